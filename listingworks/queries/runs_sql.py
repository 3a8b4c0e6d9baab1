"""DuckDB SQL for the ``runs`` queries that do not require HTML or CSV parsing."""

from listingworks.queries.shared_sql import SINGLE_RUN_TIME, screened_rows_cte
from listingworks.queries.warehouse_sql import (
    categories_after_load,
    dates_after_load,
    locations_after_load,
)

APPEND_RAW_BACKUP = r"SELECT nullif(COLUMNS(* EXCLUDE (id, scraped_at)), '') AS '\0' FROM staged_listings"

RESUME_FAILED_RUN = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)},
clean AS (SELECT * FROM stored_listings UNION ALL SELECT * FROM inserted),
sizes (table_name, changes_in_attempt, earlier, later) AS (
    SELECT 'raw_annonces', 3, count(*), 0 FROM staged_listings
    UNION ALL SELECT 'annonces', 1, 0, count(*) FROM clean
    UNION ALL SELECT 'fact_annonces', 2, 0, count(*) FROM clean
    UNION ALL SELECT 'obt_annonces', 2, 0, count(*) FROM clean
    UNION ALL SELECT 'dim_localisation', 2, count(*) FILTER (NOT is_new), count(*)
        FROM ({locations_after_load("clean")})
    UNION ALL SELECT 'dim_temps', 2, count(*) FILTER (NOT is_new), count(*)
        FROM ({dates_after_load("clean")})
    UNION ALL SELECT 'dim_categories', 2, count(*) FILTER (NOT is_new), count(*)
        FROM ({categories_after_load("clean")})
)
SELECT attempt, table_name, if(attempt < changes_in_attempt, earlier, later) AS row_count
FROM (SELECT unnest([1, 2, 3]) AS attempt, * FROM sizes)
"""


def _warehouse_totals_sql(relation: str) -> str:
    return f"""
    SELECT 'fact_annonces' AS table_name, count(*) AS row_count, sum(price_dh)::DECIMAL(28, 0) AS total_price
    FROM {relation}
    UNION ALL SELECT 'obt_annonces', count(*), sum(price_dh)::DECIMAL(28, 0) FROM {relation}
    UNION ALL SELECT 'dim_localisation', count(*), NULL FROM (SELECT DISTINCT * FROM ({locations_after_load(relation)}))
    UNION ALL SELECT 'dim_temps', count(*), NULL FROM ({dates_after_load(relation)})
    UNION ALL SELECT 'dim_categories', count(*), NULL FROM ({categories_after_load(relation)})"""


LOAD_WAREHOUSE_ATOMICALLY = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)},
clean AS (SELECT * FROM stored_listings UNION ALL SELECT * FROM inserted)
SELECT unnest([1, 2]) AS attempt, * FROM ({_warehouse_totals_sql("stored_listings")})
UNION ALL SELECT 3, * FROM ({_warehouse_totals_sql("clean")})
"""

"""DuckDB SQL for the results of ``warehouse``."""

from listingworks.queries.shared_sql import facts_sql


def locations_after_load(clean_table: str) -> str:
    """Return SQL for the location dimension after loading a clean table."""
    return f"""
SELECT *, false AS is_new FROM stored_locations
UNION ALL
SELECT *, true FROM (
    SELECT city, coalesce(district, 'Unknown') FROM {clean_table} WHERE city IS NOT NULL
    EXCEPT SELECT * FROM stored_locations)"""


def dates_after_load(clean_table: str) -> str:
    """Return SQL for the date dimension after loading a clean table."""
    return f"""
SELECT *, false AS is_new FROM stored_dates
UNION ALL
SELECT DISTINCT year(posted) * 10000 + month(posted) * 100 + day(posted) AS date_key, posted, year(posted)::INTEGER,
    month(posted)::INTEGER, rpad(monthname(posted), 9, ' '), true
FROM (SELECT announcement_date AS posted FROM {clean_table})
WHERE date_key NOT IN (SELECT date_key FROM stored_dates)"""


def categories_after_load(clean_table: str) -> str:
    """Return SQL for the category dimension after loading a clean table."""
    return f"""
SELECT *, false AS is_new FROM stored_categories
UNION ALL
SELECT *, true FROM (SELECT category FROM {clean_table} EXCEPT SELECT * FROM stored_categories)"""


GROW_LOCATION_DIMENSION = (
    f"SELECT DISTINCT * FROM ({locations_after_load('stored_listings')})"
)

GROW_DATE_DIMENSION = dates_after_load("stored_listings")

GROW_CATEGORY_DIMENSION = categories_after_load("stored_listings")

CREATE_LAYERS = """
SELECT 'staging' AS layer, 'raw_annonces' AS table_name, 15 AS column_count, count(*) AS row_count FROM staged_listings
UNION ALL SELECT 'clean', 'annonces', 15, count(*) FROM stored_listings
UNION ALL SELECT 'bi_schema', 'dim_localisation', 2, count(*) FROM stored_locations
UNION ALL SELECT 'bi_schema', 'dim_temps', 5, count(*) FROM stored_dates
UNION ALL SELECT 'bi_schema', 'dim_categories', 1, count(*) FROM stored_categories
UNION ALL SELECT 'bi_schema', 'fact_annonces', 7, 0
UNION ALL SELECT 'ml_schema', 'obt_annonces', 10, 0
"""

LOAD_WAREHOUSE = f"""
SELECT facts.*, full_date, month_name, city IS NOT NULL AS location_found, true AS category_found
FROM ({facts_sql("stored_listings")}) AS facts LEFT JOIN ({GROW_DATE_DIMENSION}) AS dates USING (date_key)
"""

REFRESH_FEATURE_TABLE = """
SELECT category, price_dh, city, coalesce(district, 'Unknown') AS district, surface_m2, rooms, bathrooms, floor,
    property_age_years, price_per_m2
FROM stored_listings
"""

PUBLISH_FACTS_TO_DATABASE = facts_sql("stored_listings")

# JDBC's calendar omits the ten days skipped at the Julian-Gregorian cutover.
PUBLISH_WAREHOUSE_TO_DATABASE = f"""
SELECT table_name, id, date_key,
    if(full_date BETWEEN '1582-10-05' AND '1582-10-14', DATE '1582-10-15', full_date) AS full_date, year, month,
    month_name, category, price_dh, city, district, surface_m2, rooms, bathrooms, floor, property_age_years,
    price_per_m2
FROM (
    SELECT 'dim_localisation' AS table_name, * FROM ({GROW_LOCATION_DIMENSION})
    UNION ALL BY NAME SELECT 'dim_temps' AS table_name, * FROM ({GROW_DATE_DIMENSION})
    UNION ALL BY NAME SELECT 'dim_categories' AS table_name, category_name AS category FROM ({GROW_CATEGORY_DIMENSION})
    UNION ALL BY NAME SELECT 'fact_annonces' AS table_name, * FROM ({PUBLISH_FACTS_TO_DATABASE})
    UNION ALL BY NAME SELECT 'obt_annonces' AS table_name, * FROM ({REFRESH_FEATURE_TABLE}))
"""

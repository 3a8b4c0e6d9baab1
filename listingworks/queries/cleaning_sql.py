"""Reference DuckDB SQL for the ``cleaning`` queries."""

from listingworks.queries.shared_sql import (
    CLEAN_COLUMNS,
    DAILY_RUN_TIME,
    FENCE_COLUMNS,
    PRICED_CTE,
    SINGLE_RUN_TIME,
    screened_rows_cte,
    market_summary_sql,
    typed_rows_cte,
)

REDACT_TITLE_PHONES = """
SELECT id, regexp_replace(trim(title, ' '), '[0-9]{10}', '[PHONE_REDACTED]', 'g') AS title,
    coalesce(len(regexp_extract_all(title, '[0-9]{10}')), 0)::INTEGER AS redactions
FROM staged_listings
"""

RESOLVE_POSTED_DATES = f"WITH {typed_rows_cte(SINGLE_RUN_TIME)} SELECT id, date_rule, announcement_date FROM typed"

PARSE_STAGED_ROWS = f"""
WITH {typed_rows_cte(SINGLE_RUN_TIME)}
SELECT * EXCLUDE (cleaned_at) FROM (SELECT {CLEAN_COLUMNS} FROM typed)
"""

PRICE_FENCES = f"""
WITH {PRICED_CTE}
SELECT category, count(*) AS prices, {FENCE_COLUMNS}
FROM priced
WHERE price_dh > 100000 AND category IS NOT NULL
GROUP BY category
"""

DAILY_FENCE_DRIFT = f"""
WITH {PRICED_CTE},
sales AS (SELECT scraped_at::DATE AS run_date, category, price_dh FROM priced WHERE price_dh > 100000),
daily AS (SELECT run_date, category, {FENCE_COLUMNS} FROM sales GROUP BY run_date, category),
overall AS (SELECT category, {FENCE_COLUMNS} FROM sales GROUP BY category),
judged AS (
    SELECT run_date, category, daily.lower_bound, daily.upper_bound,
        price_dh BETWEEN daily.lower_bound AND daily.upper_bound AS inside,
        price_dh BETWEEN overall.lower_bound AND overall.upper_bound AS inside_overall
    FROM sales JOIN daily USING (run_date, category) JOIN overall USING (category)
)
SELECT run_date, category, count(*) AS prices, lower_bound, upper_bound,
    lag(upper_bound) OVER (PARTITION BY category ORDER BY run_date) AS previous_upper,
    count(*) FILTER (NOT inside) AS outliers, count(*) FILTER (inside <> inside_overall) AS flipped
FROM judged
GROUP BY run_date, category, lower_bound, upper_bound
"""

CLEAN_STAGED_BATCH = f"WITH {screened_rows_cte(SINGLE_RUN_TIME)} SELECT * FROM inserted"

REPLAY_DAILY_RUNS = f"WITH {screened_rows_cte(DAILY_RUN_TIME)} SELECT * FROM inserted"

CLEAN_AND_SUMMARIZE = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)},
clean AS (SELECT * FROM stored_listings UNION ALL SELECT * FROM inserted)
{market_summary_sql("clean")}
"""

QUARANTINE_REJECTED_ROWS = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)}
SELECT id, category, link,
    coalesce(flaw, if(id IN (SELECT id FROM candidates), 'already_stored', 'repeated_link')) AS reason
FROM screened ANTI JOIN inserted USING (id)
"""

CLEANING_FUNNEL = f"""
WITH {screened_rows_cte(DAILY_RUN_TIME)},
progress AS (
    SELECT run_date, category,
        CASE WHEN flaw IN ('no_price', 'no_surface', 'no_date') THEN 0
            WHEN flaw = 'price_floor' THEN 1
            WHEN flaw IN ('no_category', 'below_fence', 'above_fence') THEN 2
            WHEN flaw = 'surface_band' THEN 3
            WHEN id NOT IN (SELECT id FROM inserted) THEN 4
            ELSE 5 END AS rules_met
    FROM screened
)
SELECT run_date, category, count(*) AS staged, count(*) FILTER (rules_met >= 1) AS valid,
    count(*) FILTER (rules_met >= 2) AS above_floor, count(*) FILTER (rules_met >= 3) AS within_fences,
    count(*) FILTER (rules_met >= 4) AS in_band, count(*) FILTER (rules_met >= 5) AS inserted
FROM progress
GROUP BY run_date, category
"""

UPSERT_LATEST_LISTINGS = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)},
latest AS (
    SELECT {CLEAN_COLUMNS} FROM screened WHERE flaw IS NULL AND link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, id DESC) = 1
),
updated AS (
    SELECT known.* REPLACE (latest.price_dh AS price_dh, latest.surface_m2 AS surface_m2,
        latest.price_per_m2 AS price_per_m2, latest.cleaned_at AS cleaned_at)
    FROM stored_listings AS known JOIN latest ON known.link = latest.link
    WHERE known.price_dh <> latest.price_dh OR known.surface_m2 <> latest.surface_m2
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'unchanged' FROM stored_listings ANTI JOIN updated USING (id)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN stored_listings AS a USING (id) ANTI JOIN stored_listings AS b USING (link)
"""

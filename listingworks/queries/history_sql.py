"""DuckDB SQL for the exact results of ``history``."""

from listingworks.queries.shared_sql import PRICED_CTE

_RUNS_CTE = """runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT scraped_at::DATE AS run_date FROM staged_listings)
)"""

DEDUPE_SIGHTINGS = """
SELECT id, link, category, title, price, count(*) OVER same_link AS sightings,
    min(scraped_at) OVER same_link AS first_seen, max(scraped_at) OVER same_link AS last_seen
FROM staged_listings
WINDOW same_link AS (PARTITION BY link, CASE WHEN link IS NULL THEN id END)
QUALIFY id = min(id) OVER same_link
"""

MISSED_PRICE_CHANGES = f"""
WITH {PRICED_CTE},
latest AS (
    SELECT link, price_dh AS latest_price, scraped_at AS seen_at FROM priced WHERE price_dh > 100000
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY scraped_at DESC, id DESC) = 1
)
SELECT id, link, price_dh AS stored_price, latest_price, (latest_price - price_dh)::DECIMAL(19, 0) AS change_dh, seen_at
FROM stored_listings JOIN latest USING (link)
WHERE latest_price <> price_dh
"""

LISTING_PRICE_HISTORY = f"""
WITH {PRICED_CTE},
marked AS (
    SELECT *, price_dh IS DISTINCT FROM lag(price_dh) OVER (PARTITION BY link ORDER BY scraped_at, id) AS opens
    FROM priced WHERE link IS NOT NULL AND price_dh IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY link ORDER BY scraped_at, id)::INTEGER AS version FROM marked
)
SELECT link, version, price_dh, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY link ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY link, version, price_dh
"""

LISTING_PRESENCE_SPELLS = f"""
WITH {_RUNS_CTE},
seen AS (SELECT DISTINCT link, scraped_at::DATE AS run_date FROM staged_listings WHERE link IS NOT NULL),
marked AS (
    SELECT *, previous_run IS DISTINCT FROM lag(run_date) OVER (PARTITION BY link ORDER BY run_date) AS follows_gap
    FROM seen JOIN runs USING (run_date)
),
numbered AS (SELECT *, sum(follows_gap::INTEGER) OVER (PARTITION BY link ORDER BY run_date) AS spell FROM marked)
SELECT link, min(run_date) AS first_day, max(run_date) AS last_day, count(*)::INTEGER AS run_days,
    max(run_date) = (SELECT max(run_date) FROM runs) AS still_listed
FROM numbered
GROUP BY link, spell
"""

DAILY_LISTING_CHURN = f"""
WITH {_RUNS_CTE},
links AS (SELECT category, link, list(DISTINCT scraped_at::DATE) AS days FROM staged_listings GROUP BY ALL),
link_runs AS (SELECT *, unnest((SELECT list(runs) FROM runs), recursive := true) FROM links),
states AS (
    SELECT *, list_contains(days, run_date) AS seen, coalesce(list_contains(days, previous_run), false) AS seen_before
    FROM link_runs
)
SELECT run_date, category, count(link) FILTER (seen) AS links,
    count(link) FILTER (list_min(days) = run_date) AS new_links,
    count(link) FILTER (seen AND NOT seen_before AND list_min(days) < run_date) AS returned_links,
    count(link) FILTER (seen_before AND NOT seen) AS gone_links
FROM states
GROUP BY run_date, category
"""

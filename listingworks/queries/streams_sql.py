"""DuckDB SQL for the final results of ``streams``."""

from listingworks.queries.shared_sql import PRICED_CTE, market_summary_sql

STREAM_NEW_LINKS = """
SELECT link, id, category, price, scraped_at
FROM staged_listings ANTI JOIN stored_listings USING (link)
WHERE link IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY link)
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH {PRICED_CTE}
SELECT DISTINCT known.id, priced.price_dh AS new_price, link, known.price_dh AS stored_price,
    (stored_price - new_price)::DECIMAL(19, 0) AS drop_dh
FROM priced JOIN stored_listings AS known USING (link)
WHERE new_price > 100000 AND 100 * new_price::HUGEINT <= 95 * stored_price::HUGEINT
"""

STREAM_LATEST_SIGHTINGS = f"""
WITH {PRICED_CTE}
SELECT link, id AS latest_id, price_dh AS latest_price, min(price_dh) OVER same_link AS lowest_price,
    min(scraped_at) OVER same_link AS first_seen, scraped_at AS last_seen, count(*) OVER same_link AS sightings
FROM priced
WHERE link IS NOT NULL
WINDOW same_link AS (PARTITION BY link)
QUALIFY row_number() OVER (same_link ORDER BY scraped_at DESC, id DESC) = 1
"""

STREAM_INTAKE_WINDOWS = """
SELECT time_bucket(INTERVAL 10 MINUTE, scraped_at) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end,
    category, count(*) AS records,
    count(*) FILTER (NOT regexp_matches(coalesce(price, ''), '[0-9]')) AS without_price,
    count(*) FILTER (coalesce(city, '') IN ('', 'N/A')) AS without_city
FROM staged_listings
GROUP BY ALL
"""

STREAM_CRAWL_SESSIONS = """
WITH marked AS (
    SELECT category, scraped_at,
        scraped_at > lag(scraped_at) OVER (PARTITION BY category ORDER BY scraped_at) + INTERVAL 5 MINUTE AS opens
    FROM staged_listings
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY category ORDER BY scraped_at) AS session_no FROM marked
)
SELECT category, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS records
FROM numbered
GROUP BY category, session_no
"""

STREAM_MARKET_SUMMARY = market_summary_sql("stored_listings")

"""DuckDB SQL for the results of ``matching``. Uses pairwise joins, so it is only suitable for small tables."""

from listingworks.queries.shared_sql import SQL_WHITE_SPACE

_PAIRS_CTE = f"""titled AS (
    SELECT *, nullif(trim(regexp_replace(lower(title), '{SQL_WHITE_SPACE}+', ' ', 'g'), ' '), '') AS plain_title
    FROM stored_listings
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, abs(a.announcement_date - b.announcement_date)::INTEGER AS days_apart,
        abs(a.price_dh - b.price_dh)::DECIMAL(19, 0) AS price_gap
    FROM titled AS a JOIN titled AS b USING (category, city, surface_m2, plain_title)
    WHERE a.district IS NOT DISTINCT FROM b.district AND days_apart <= 30
        AND 100 * least(a.price_dh, b.price_dh)::HUGEINT >= 95 * greatest(a.price_dh, b.price_dh)::HUGEINT
)"""

REPOST_PAIRS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs WHERE id_a < id_b"

REPOST_CLUSTERS = f"""
WITH RECURSIVE {_PAIRS_CTE},
reachable (id, member) AS (
    SELECT id, id FROM stored_listings
    UNION
    SELECT id, id_b FROM reachable JOIN pairs ON member = id_a
)
SELECT reachable.id, min(member) AS property_id, count(*) AS postings, min(announcement_date) AS first_posted
FROM reachable JOIN stored_listings ON member = stored_listings.id
GROUP BY reachable.id
"""

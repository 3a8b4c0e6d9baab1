"""DuckDB SQL for the exact results of ``market``. Uses pairwise joins, so it is only suitable for small tables."""

from listingworks.queries.shared_sql import (
    LOCATED_CTE,
    SINGLE_RUN_TIME,
    ROUNDED_MEAN_PRICE_M2,
    facts_sql,
    screened_rows_cte,
    market_summary_sql,
)

MARKET_SUMMARY = market_summary_sql("stored_listings")

MONTHLY_PRICE_TREND = """
WITH months AS (
    SELECT city, category, date_trunc('month', announcement_date)::DATE AS month_start, count(*) AS listings,
        avg(price_per_m2) AS avg_price_m2
    FROM stored_listings
    GROUP BY ALL
)
SELECT this.*, earlier.avg_price_m2 AS previous_avg, this.avg_price_m2 / nullif(earlier.avg_price_m2, 0) AS change_ratio
FROM months AS this LEFT JOIN months AS earlier
    ON this.city IS NOT DISTINCT FROM earlier.city AND this.category = earlier.category
    AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
"""

MARKET_ROLLUP = f"""
SELECT (3 - grouping(city) - grouping(district) - grouping(category))::INTEGER AS depth, city, district, category,
    count(*) AS listings, sum(price_dh)::DECIMAL(28, 0) AS total_price, sum(surface_m2)::BIGINT AS total_surface,
    total_price / nullif(total_surface, 0) AS pooled_price_m2
FROM ({facts_sql("stored_listings")})
GROUP BY ROLLUP (city, district, category)
HAVING count(*) > 0
"""

DISTRICT_PRICE_PERCENTILES = """
SELECT city, coalesce(district, 'Unknown') AS district, category, count(*) AS listings,
    quantile_cont(price_per_m2::DOUBLE, 0.1) AS p10, quantile_cont(price_per_m2::DOUBLE, 0.5) AS p50,
    quantile_cont(price_per_m2::DOUBLE, 0.9) AS p90
FROM stored_listings
GROUP BY ALL
"""

TOP_DISTRICTS_BY_PRICE = f"""
WITH {LOCATED_CTE},
districts AS (
    SELECT city, category, district, count(*) AS listings, {ROUNDED_MEAN_PRICE_M2} AS avg_price_m2
    FROM located GROUP BY ALL HAVING listings >= 5
)
SELECT city, category,
    row_number() OVER (PARTITION BY city, category ORDER BY avg_price_m2 DESC, listings DESC, district)::INTEGER
        AS price_rank,
    district, listings, avg_price_m2
FROM districts
QUALIFY price_rank <= 3
"""

PRICE_BAND_HISTOGRAM = """
WITH bands AS (
    SELECT city, category, price_dh::BIGINT // 250000 * 250000 AS band_start, count(*) AS listings
    FROM stored_listings GROUP BY ALL
)
SELECT *, listings / sum(listings) OVER market AS share,
    sum(listings) OVER (market ORDER BY band_start) / sum(listings) OVER market AS cumulative_share
FROM bands
WINDOW market AS (PARTITION BY city, category)
"""

ROLLING_CITY_PRICES = """
SELECT DISTINCT city, category, announcement_date,
    count(*) OVER (PARTITION BY city, category, announcement_date) AS listings,
    count(*) OVER recent AS listings_30d, avg(price_per_m2) OVER recent AS avg_price_m2_30d
FROM stored_listings
WINDOW recent AS (
    PARTITION BY city, category ORDER BY announcement_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""

UNDERPRICED_LISTINGS = f"""
WITH {LOCATED_CTE},
markets AS (
    SELECT city, district, category, count(*) AS peers, list(price_per_m2 ORDER BY price_per_m2) AS prices,
        prices[(peers + 1) // 2] + prices[peers // 2 + 1] AS twice_median
    FROM located GROUP BY city, district, category
)
SELECT id, city, district, category, price_per_m2, peers, twice_median / 2 AS median_price_m2,
    price_per_m2 / median_price_m2 AS price_ratio
FROM located JOIN markets USING (city, district, category)
WHERE 8 * price_per_m2 < 3 * twice_median
"""

COMPARABLE_LISTINGS = f"""
WITH {LOCATED_CTE}
SELECT this.id,
    row_number() OVER (PARTITION BY this.id
        ORDER BY abs(this.surface_m2 - other.surface_m2), other.announcement_date DESC, other.id)::INTEGER AS closeness,
    other.id AS comparable_id, abs(this.surface_m2 - other.surface_m2) AS surface_gap,
    other.price_dh AS comparable_price
FROM located AS this JOIN located AS other USING (city, district, category)
WHERE this.id <> other.id
QUALIFY closeness <= 5
"""

NEW_LISTINGS_AGAINST_MARKET = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)}
SELECT fresh.id, fresh.announcement_date, fresh.price_per_m2, count(known.id) AS market_listings,
    avg(known.price_per_m2) AS market_price_m2, fresh.price_per_m2 / market_price_m2 AS price_ratio
FROM inserted AS fresh LEFT JOIN stored_listings AS known
    ON fresh.city = known.city AND fresh.category = known.category
    AND fresh.announcement_date - known.announcement_date BETWEEN 1 AND 90
GROUP BY fresh.id, fresh.announcement_date, fresh.price_per_m2
"""

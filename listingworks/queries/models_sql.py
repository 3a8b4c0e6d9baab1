"""DuckDB SQL for the ``models`` queries that have a closed-form solution."""

from listingworks.queries.shared_sql import LOCATED_CTE

DISTRICT_TRAITS = f"""
WITH {LOCATED_CTE}
SELECT city, district, count(*) AS listings, avg(ln(price_per_m2)) AS log_price, avg(ln(surface_m2)) AS log_surface
FROM located
WHERE price_per_m2 > 0 AND surface_m2 > 0
GROUP BY city, district
HAVING listings >= 5
"""

SURFACE_PRICE_ELASTICITY = """
SELECT city, category, count(*) AS listings, regr_intercept(ln(price_dh), ln(surface_m2)) AS intercept,
    regr_slope(ln(price_dh), ln(surface_m2)) AS elasticity, regr_r2(ln(price_dh), ln(surface_m2)) AS r2
FROM stored_listings
WHERE price_dh > 0 AND surface_m2 > 0
GROUP BY city, category
HAVING listings >= 10 AND count(DISTINCT surface_m2) > 1 AND count(DISTINCT price_dh) > 1
"""

"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

CLEAN_COLUMNS = """id, category, title, price_dh, city, district, surface_m2, rooms, bathrooms, floor,
    property_age_years, price_per_m2, announcement_date, link, cleaned_at"""

SINGLE_RUN_TIME = "TIMESTAMP '2026-03-31 02:12:00'"
DAILY_RUN_TIME = "scraped_at::DATE + INTERVAL 132 MINUTE"

PRICED_CTE = """priced AS (
    SELECT *, try_cast(nullif(regexp_replace(price, '[^0-9]', '', 'g'), '') AS DECIMAL(18, 0)) AS price_dh
    FROM staged_listings
)"""

LOCATED_CTE = """located AS (
    SELECT * FROM stored_listings
    WHERE city NOT IN ('', 'N/A', 'Unknown', 'Autre secteur')
        AND district NOT IN ('', 'N/A', 'Unknown', 'Autre secteur')
)"""

FENCE_COLUMNS = """quantile_cont(price_dh::DOUBLE, 0.25) AS q1, quantile_cont(price_dh::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"""

# DuckDB divides decimals as doubles, so use integer arithmetic for means that must round exactly.
ROUNDED_MEAN_PRICE_M2 = "((floor(2 * sum(price_per_m2))::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(19, 0)"
MEAN_PRICE = "(((200 * sum(price_dh)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(22, 0) * 0.01)::DECIMAL(20, 2)"

SQL_WHITE_SPACE = r"[ \t-\r]"


def facts_sql(relation: str) -> str:
    """Return SQL that selects fact rows from a relation with the clean table's schema."""
    return f"""
    SELECT id, year(announcement_date) * 10000 + month(announcement_date) * 100 + day(announcement_date) AS date_key,
        category, price_dh, city, coalesce(district, 'Unknown') AS district, surface_m2
    FROM {relation}"""


def market_summary_sql(relation: str) -> str:
    """Return the market summary SQL for a relation with the clean table's schema."""
    return f"""
SELECT city, district, count(*) AS listings_count, {ROUNDED_MEAN_PRICE_M2} AS avg_price_m2
FROM {relation}
GROUP BY city, district
ORDER BY listings_count DESC"""


def _parse_integer_sql(column: str) -> str:
    return f"try_cast(regexp_extract({column}, '^{SQL_WHITE_SPACE}*([+-]?[0-9]+){SQL_WHITE_SPACE}*$', 1) AS INTEGER)"


def typed_rows_cte(run_time: str) -> str:
    """Return the CTE chain ending in ``typed``, which parses staged rows into typed columns."""
    return rf"""{PRICED_CTE},
date_parts AS (
    SELECT *, {run_time} AS cleaned_at, cleaned_at::DATE AS run_date,
        try_cast(regexp_replace(date_posted, '[^0-9]', '', 'g') AS INTEGER) AS n,
        regexp_extract(date_posted, '^[0-9]+') AS day_text,
        list_position(
            ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october',
                'november', 'december', 'janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
                'septembre', 'octobre', 'novembre', 'décembre'],
            lower(regexp_extract(date_posted, '\pL+'))) AS month_position,
        CASE WHEN date_posted ILIKE '%minute%' OR date_posted ILIKE '%heure%' THEN 'today'
            WHEN date_posted ILIKE '%jour%' THEN 'days'
            WHEN date_posted ILIKE '%mois%' THEN 'months'
            WHEN regexp_matches(date_posted, '^[0-9][0-9]? \pL') THEN 'day_month'
            ELSE 'default' END AS date_rule
    FROM priced
),
typed AS (
    SELECT id, category, price_dh, city, district, link, scraped_at, cleaned_at, run_date, date_rule,
        regexp_replace(trim(title, ' '), '[0-9]{{10}}', '[PHONE_REDACTED]', 'g') AS title,
        {_parse_integer_sql("surface")} AS surface_m2,
        {_parse_integer_sql("rooms")} AS rooms,
        {_parse_integer_sql("bathrooms")} AS bathrooms,
        {_parse_integer_sql("floor")} AS floor,
        2026 - try_cast(regexp_extract(build_year, '^[0-9]{{4}}$') AS INTEGER) AS property_age_years,
        (price_dh::HUGEINT * 200000000000 + abs(surface_m2::BIGINT))
            // nullif(2 * surface_m2::BIGINT, 0) AS unit_price_digits,
        (unit_price_digits::DECIMAL(29, 0) * 0.00000000001)::DECIMAL(29, 11) AS price_per_m2,
        CASE date_rule
            WHEN 'days' THEN CASE WHEN n <= run_date - DATE '0001-01-01' THEN run_date - n END
            WHEN 'months' THEN
                CASE WHEN n <= datediff('month', DATE '0001-01-01', run_date) THEN (run_date - to_months(n))::DATE END
            WHEN 'day_month' THEN
                try_cast(year(run_date) || '-' || ((month_position - 1) % 12 + 1) || '-' || day_text AS DATE)
            ELSE run_date END AS announcement_date
    FROM date_parts
)"""


def screened_rows_cte(run_time: str) -> str:
    """Return the CTE chain through ``screened`` (each row's first validation failure) and ``inserted``."""
    return f"""{typed_rows_cte(run_time)},
fences AS (
    SELECT run_date, category, {FENCE_COLUMNS}
    FROM typed WHERE price_dh > 100000 GROUP BY run_date, category
),
screened AS (
    SELECT typed.*,
        CASE WHEN price_dh IS NULL THEN 'no_price'
            WHEN coalesce(surface_m2, 0) <= 0 THEN 'no_surface'
            WHEN announcement_date IS NULL THEN 'no_date'
            WHEN price_dh <= 100000 THEN 'price_floor'
            WHEN category IS NULL THEN 'no_category'
            WHEN price_dh < lower_bound THEN 'below_fence'
            WHEN price_dh > upper_bound THEN 'above_fence'
            WHEN NOT CASE category
                WHEN 'Appartement' THEN surface_m2 BETWEEN 20 AND 1000
                WHEN 'Villa_Riad' THEN surface_m2 > 80
                WHEN 'Terrain_Ferme' THEN surface_m2 > 50
                WHEN 'Bureau_Plateau' THEN surface_m2 > 10
                WHEN 'Commerce' THEN surface_m2 > 10
                ELSE true END THEN 'surface_band' END AS flaw
    FROM typed LEFT JOIN fences USING (run_date, category)
),
candidates AS (
    SELECT * FROM screened WHERE flaw IS NULL
    QUALIFY link IS NULL OR id = min(id) OVER (PARTITION BY link, run_date)
),
inserted AS (
    SELECT {CLEAN_COLUMNS}
    FROM candidates ANTI JOIN stored_listings AS a USING (id) ANTI JOIN stored_listings AS b USING (link)
    QUALIFY link IS NULL OR run_date = min(run_date) OVER (PARTITION BY link)
)"""

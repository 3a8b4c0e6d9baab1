"""DuckDB SQL for the results of ``quality``."""

from listingworks.queries.shared_sql import (
    MEAN_PRICE,
    SINGLE_RUN_TIME,
    facts_sql,
    screened_rows_cte,
)

_FACTS_CTE = f"facts AS ({facts_sql('stored_listings')})"

VALIDATE_WAREHOUSE = f"""
WITH {_FACTS_CTE},
checks (check_name, observed, expected) AS (
    SELECT 'row_count', count(*), count(*) FROM facts
    UNION ALL SELECT 'orphaned_records', count(*) FILTER (city IS NULL), 0 FROM facts
    UNION ALL SELECT 'min_price', min(price_dh), min(price_dh) FROM facts
    UNION ALL SELECT 'max_price', max(price_dh), max(price_dh) FROM facts
    UNION ALL SELECT 'avg_price', {MEAN_PRICE}, {MEAN_PRICE} FROM facts
    UNION ALL SELECT 'unknown_districts', count(*) FILTER (district = 'Unknown'), NULL FROM facts
)
SELECT check_name, observed::DECIMAL(22, 2) AS observed, expected::DECIMAL(22, 2) AS expected,
    CASE WHEN check_name <> 'unknown_districts' THEN observed IS NOT DISTINCT FROM expected END AS passed
FROM checks
"""

CHECK_LAYER_COUNTS = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)}
SELECT 'Clean Layer' AS layer, count(*) + (SELECT count(*) FROM inserted) AS row_count FROM stored_listings
UNION ALL
SELECT 'Fact Table', count(*) FROM stored_listings
"""

CHECK_MISSING_DISTRICTS = f"""
WITH {_FACTS_CTE}
SELECT city, count(*) AS total_listings, count(*) FILTER (district = 'Unknown') AS unknown_districts,
    ((20000 * unknown_districts + total_listings) // (2 * total_listings) * 0.01) || '%' AS missing_rate
FROM facts
GROUP BY city
ORDER BY total_listings DESC
"""

CHECK_ORPHANS = f"""
WITH {_FACTS_CTE}
SELECT count(*) AS orphaned_records FROM facts ANTI JOIN stored_locations USING (city, district)
"""

FIND_ORPHAN_FACTS = f"""
WITH {_FACTS_CTE},
flagged AS (
    SELECT id, city, district, date_key, category,
        NOT EXISTS (FROM stored_locations AS known
            WHERE known.city = facts.city AND known.district = facts.district) AS no_location,
        date_key NOT IN (SELECT date_key FROM stored_dates) AS no_date,
        category NOT IN (SELECT category_name FROM stored_categories) AS no_category
    FROM facts
)
SELECT * FROM flagged WHERE no_location OR no_date OR no_category
"""

CHECK_PRICE_SANITY = f"""
SELECT unnest(['Fact Table', 'ML OBT']) AS source, min(price_dh) AS min_p, max(price_dh) AS max_p, {MEAN_PRICE} AS avg_p
FROM stored_listings
"""

PROFILE_FEATURE_TABLE = """
WITH features AS (
    SELECT category, price_dh::DOUBLE AS price,
        unnest(['surface_m2', 'rooms', 'bathrooms', 'floor', 'property_age_years', 'price_per_m2']) AS feature,
        unnest([surface_m2, rooms, bathrooms, floor, property_age_years, price_per_m2::DOUBLE]) AS value
    FROM stored_listings
)
SELECT category, feature, count(*) AS row_count, count(*) - count(value) AS null_count, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT price) FILTER (value IS NOT NULL) > 1
        THEN corr(value, price) END AS price_corr
FROM features
GROUP BY category, feature
"""

EXTRACTION_COVERAGE = """
SELECT scraped_at::DATE AS run_date, category, field, count(*) AS records,
    count(*) FILTER (coalesce(value, '') IN ('', 'N/A')
        OR field = 'district' AND value IN ('Autre secteur', 'Unknown')
        OR field = 'date_posted' AND value = 'Date Unknown') AS missing,
    missing / records AS missing_share
FROM staged_listings UNPIVOT INCLUDE NULLS (
    value FOR field IN (title, price, city, district, surface, rooms, bathrooms, floor, build_year, date_posted))
GROUP BY run_date, category, field
"""

PHONE_LEAK_AUDIT = """
WITH texts AS (
    SELECT id, field, content,
        [chain FOR chain IN regexp_extract_all(content, '[0-9]([ .-]?[0-9])*')
            IF length(translate(chain, ' .-', '')) >= 10] AS found
    FROM staged_listings UNPIVOT (content FOR field IN (title, details))
)
SELECT id, field, len(found)::INTEGER AS numbers,
    len([chain FOR chain IN found IF NOT regexp_matches(chain, '[0-9]{10}')])::INTEGER AS missed,
    regexp_replace(content, '[0-9]([ .-]?[0-9]){9,}', '[PHONE_REDACTED]', 'g') AS masked_text
FROM texts
WHERE len(found) > 0
"""

_AMOUNT_PATTERN = r"(?:^|[^0-9])((?:[0-9]{1,3}(?:[ \x{A0}\x{202F}.][0-9]{3})+|[0-9]+)(?:,[0-9]{1,2})?)[ \x{A0}\x{202F}]*"

MISREAD_NUMBER_AUDIT = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)},
texts AS (SELECT id, price_dh, surface_m2, details FROM typed JOIN staged_listings USING (id)),
readings (id, field, staged_value, written) AS (
    SELECT id, 'price', price_dh, regexp_extract(details, '{_AMOUNT_PATTERN}DH', 1, 'i') FROM texts
    UNION ALL SELECT id, 'surface', surface_m2, regexp_extract(details, '{_AMOUNT_PATTERN}m²', 1, 'i') FROM texts
)
SELECT id, field, staged_value,
    try_cast(replace(regexp_replace(written, '[^0-9,]', '', 'g'), ',', '.') AS DECIMAL(20, 2)) AS written_value,
    id IN (SELECT id FROM inserted) AS inserted
FROM readings
WHERE written_value IS NOT NULL AND written_value IS DISTINCT FROM staged_value
"""

FEATURE_DRIFT = f"""
WITH {screened_rows_cte(SINGLE_RUN_TIME)},
sides AS (SELECT false AS is_new, * FROM stored_listings UNION ALL SELECT true, * FROM inserted),
numbers AS (
    SELECT is_new, category, COLUMNS('price_|surface_|rooms|floor|property_')::DECIMAL(29, 11) FROM sides
),
shares AS (
    SELECT *,
        count(value) FILTER (NOT is_new) OVER up / nullif(count(value) FILTER (NOT is_new) OVER whole, 0) AS old_share,
        count(value) FILTER (is_new) OVER up / nullif(count(value) FILTER (is_new) OVER whole, 0) AS new_share
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_new, category))))
    WINDOW whole AS (PARTITION BY category, feature), up AS (PARTITION BY category, feature ORDER BY value)
)
SELECT category, feature, count(value) FILTER (NOT is_new) AS old_values, count(value) FILTER (is_new) AS new_values,
    avg((value IS NULL)::INT) FILTER (NOT is_new) AS old_null_share,
    avg((value IS NULL)::INT) FILTER (is_new) AS new_null_share, max(abs(old_share - new_share)) AS distance
FROM shares GROUP BY category, feature
"""

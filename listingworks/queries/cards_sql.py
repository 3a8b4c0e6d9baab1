"""Reference DuckDB SQL for the ``cards`` queries."""

_SPACE_CHARACTERS = r"\t-\r\x{85}\pZ"
_SPACE = f"[{_SPACE_CHARACTERS}]"
_LOCATION_PATTERN = (
    rf"dans{_SPACE}+([^,{_SPACE_CHARACTERS}][^,\n]*)(?:,{_SPACE}*([^,\n]*))?"
)


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _extract_number_sql(unit: str) -> str:
    return rf"coalesce(nullif(regexp_extract(card_text, '(\p{{Nd}}+){_SPACE}*{unit}', 1), ''), 'N/A')"


_FIELDS_CTE = rf"""
WITH split AS (
    SELECT *,
        [{_strip_sql("line")} FOR line IN string_split(card_text, chr(10)) IF {_strip_sql("line")} <> ''] AS lines,
        nullif(regexp_extract(card_text, '([\p{{Nd}}{_SPACE_CHARACTERS}]+)(?i:DH)', 1), '') AS price_run,
        nullif(regexp_extract(card_text, '{_LOCATION_PATTERN}', 1), '') AS city_text,
        nullif(regexp_extract(card_text, '{_LOCATION_PATTERN}', 2), '') AS district_text
    FROM listing_cards
    WHERE card_text IS NOT NULL
),
fields AS (
    SELECT card_id, category, link, card_text,
        len(lines)::INTEGER AS line_count,
        regexp_replace(lines[1], '\p{{Nd}}+{_SPACE}*(?i:m²|ch|sdb|étage).*', '') AS title_head,
        coalesce({_strip_sql("title_head")}, 'N/A') AS title,
        CASE WHEN contains(lines[-1], 'DH') THEN date_hint ELSE coalesce(lines[-1], 'N/A') END AS date_posted,
        coalesce({_strip_sql("replace(price_run, ' ', '')")}, 'N/A') AS price,
        {_extract_number_sql("m²")} AS surface,
        {_extract_number_sql("(?i:chambre)")} AS rooms,
        {_extract_number_sql(f"(?i:sdb|salles?{_SPACE}*de{_SPACE}*bain)")} AS bathrooms,
        {_extract_number_sql("(?i:étage|etage)")} AS floor,
        coalesce({_strip_sql("city_text")}, 'N/A') AS city,
        CASE WHEN city_text IS NULL THEN 'N/A'
            ELSE coalesce({_strip_sql("district_text")}, 'Autre secteur') END AS district
    FROM split
)"""

EXTRACT_LISTING_RECORDS = f"""{_FIELDS_CTE}
SELECT card_id, category, title, price, city, district, surface, rooms, bathrooms, floor, 'N/A' AS build_year, link,
    date_posted, card_text AS details
FROM fields
WHERE contains(link, '/vi/') OR contains(link, '.htm')
"""

EXTRACT_TITLE_AND_DATE = (
    f"{_FIELDS_CTE} SELECT card_id, line_count, title, date_posted FROM fields"
)

EXTRACT_PRICE_AND_SPECS = (
    f"{_FIELDS_CTE} SELECT card_id, price, surface, rooms, bathrooms, floor FROM fields"
)

EXTRACT_LOCATION = f"{_FIELDS_CTE} SELECT card_id, city, district FROM fields"

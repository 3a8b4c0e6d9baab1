"""Generators for small edge-case input tables with nulls, ties, boundary values and hot keys.

All data is synthetic, including the phone numbers and the deliberately malformed HTML and CSV.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from listingworks.schemas import INPUT_TABLES, RAW_FIELDS
from tests.support import create_arrow_table, clean_row, staged_row

SITE_URL = "https://site.example"
CATEGORY_URLS = [
    {"category": "Appartement", "base_url": f"{SITE_URL}/fr/flats", "enabled": True},
    {
        "category": "Maison",
        "base_url": f"{SITE_URL}/fr/maisons-%C3%A0",
        "enabled": True,
    },
    {"category": "Autre", "base_url": f"{SITE_URL}/fr/other", "enabled": False},
]
CATEGORIES = (
    ["Appartement"] * 5
    + ["Maison"] * 3
    + ["Villa_Riad", "Terrain_Ferme", "Commerce", "Bureau_Plateau", ""]
)
CITIES = ["Rabat"] * 14 + [
    "Fès",
    "Fès",
    "Fes",
    "FÈS ",
    "rabat",
    "Rabbat",
    "Salé",
    "😀",
    "N/A",
    "",
    None,
]
DISTRICTS = ["Agdal"] * 9 + [
    "Centre",
    "Centre",
    "Océan",
    "Océan",
    "Zaer",
    "Unknown",
    "Autre secteur",
    "N/A",
    "",
    None,
]
TITLES = ["Maison calme"] * 8 + [
    " MAISON\t calme ",
    "Été",
    "été",
    " ",
    "",
    None,
    'a,"b"\\\r\nc\r',
    "Tél 0600000000",
]
PRICES = [
    "1 000 000 DH",
    "950\u202f000",
    "100000",
    "100001",
    "-99,5",
    "9" * 18,
    "1" + "0" * 18,
    "0" * 30 + "900000",
]
COUNTS = [
    *"20 19 1000 1001 80 81 50 51 10 11 -3 0 85.5 ٦٦ 2147483648".split(),
    " +85\t",
]
DATE_TEXTS = "il y a 3 JOURS|il y a 1 mois|Aujourd'hui|Aujourd'hui 08:15|5 AOÛT|31 février|6777 mois".split(
    "|"
)
CARD_WORDS = (
    "Villa|dans|dedans|Dans|,|Rabat|Agdal|il y a 2 jours|😀|0600000000|06.00-00 00 00|"
    "85|1|200|٦٦|m²|M²|m2|DH|dh|Dhar|ch|CHAMBRES|sdb|salles de\nbain|Étage|etage|"
    " | | |\n|\n|\r\n|\t|\u00a0|\u202f|\u2028"
).split("|")
HTML_FRAGMENTS = (
    """<a href="/vi/1.htm">|<A class=x HREF='../a/./2.htm?x=1&amp;y=2'>|<a href=3.html>|</a>|</A >|"""
    """<a title="a > b"\n href = "//other.example/4.htm#top">|<a data-href="5.htm" href="/account">|"""
    """<a href="/PLAN.HTM">|<a href="?next=6&#46;htm">|<a name="top">|<abbr href='7.htm'>|"""
    """<!-- <a href="8.htm"> -->|<script>x = '<a href="9.htm">' < 1</script>|<STYLE>a > p {}</STYLE>|"""
    """<img alt="<a href='10.htm'>">|<b title="<!--">|<div>|</div>|<P>|<br/>|<li>|<h3>|<pre>|<span>|</span>|"""
    "Villa|il y a| 3 jours|il\n y&nbsp;a 2 mois|Il y a|85 m&#178;|1 < 2|R&D |"
    "&lt;div&gt;|&amp;lt;|&#x1F600;|&#10;|&#146;|&eacute;|&nosuch;| |\r\n|\u00a0|\u202f"
).split("|")
EXTREME_LISTINGS = [
    clean_row(-(2**63), 10**18 - 1, 1, announcement_date=date.min),
    clean_row(2**62, 10**18 - 2, 1, announcement_date=date.min),
    clean_row(4000, 100_001, 2**31 - 1, announcement_date=date.max),
    clean_row(4001, announcement_date=date(1582, 10, 10)),
]


def write_tables(output_dir, **tables):
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    date_row = {
        "date_key": 20250601,
        "full_date": date(2025, 6, 1),
        "year": 2025,
        "month": 6,
        "month_name": "June     ",
    }
    return write_tables(
        output_dir,
        category_urls=CATEGORY_URLS,
        result_pages=[
            _generate_page(rng, rng.getrandbits(63) - 2**62) for _ in range(150)
        ],
        listing_cards=[_generate_card(rng, card_id) for card_id in range(1500)],
        staged_listings=[
            _generate_staged_row(rng, id) for id in rng.sample(range(-50, 3000), 1500)
        ],
        backup_files=[_generate_backup(rng, file_id) for file_id in range(60)],
        stored_listings=[
            _generate_clean_row(rng, id) for id in rng.sample(range(-50, 3000), 600)
        ]
        + EXTREME_LISTINGS,
        stored_locations=[
            {"city": city, "district": "Agdal"} for city in ("Rabat", "Rabat", "Unused")
        ],
        stored_dates=[date_row],
        stored_categories=[{"category_name": "Maison"}, {"category_name": "Unused"}],
    )


def _sample_with_edge_cases(rng, typical_value, edge_cases, edge_case_rate=0.2):
    return (
        rng.choice([*edge_cases, "N/A", "", None])
        if rng.random() < edge_case_rate
        else typical_value
    )


def _generate_card_text(rng):
    return "".join(rng.choices(CARD_WORDS, k=rng.randrange(30)))


def _generate_card(rng, card_id):
    return {
        "card_id": card_id,
        "category": rng.choice(CATEGORIES),
        "link": _sample_with_edge_cases(
            rng, f"{SITE_URL}/{card_id}.htm", ["/vi/1", "/VI/1.HTM"]
        ),
        "card_text": _sample_with_edge_cases(
            rng, _generate_card_text(rng), [" \n\u00a0"], 0.05
        ),
        "date_hint": rng.choice(["il y a 5 heures", "Date Unknown", None]),
    }


def _generate_staged_row(rng, id):
    scrape_start = datetime(
        2026, 3, rng.choice([24, 25, 28, 29, 31]), rng.choice([2, 2, 23]), 12
    )
    return staged_row(
        id,
        category=rng.choice([*CATEGORIES, None]),
        title=rng.choice([*TITLES, "212600000099 et 06 00 00 00 00"]),
        price=_sample_with_edge_cases(
            rng,
            str(
                rng.choice([855, 900, 900, 950, 1000, rng.randrange(150, 3000)]) * 1000
            ),
            PRICES,
        ),
        city=rng.choice(CITIES),
        district=rng.choice(DISTRICTS),
        surface=_sample_with_edge_cases(rng, str(rng.randrange(40, 200)), COUNTS, 0.4),
        rooms=_sample_with_edge_cases(rng, "3", COUNTS),
        bathrooms=_sample_with_edge_cases(rng, "1", COUNTS),
        floor=_sample_with_edge_cases(rng, "0", COUNTS),
        build_year=_sample_with_edge_cases(
            rng, "N/A", ["2000", "2030", "98", "2000\n", " 2000"]
        ),
        link=rng.choice(
            [f"{SITE_URL}/old/{rng.randrange(400)}.htm"] * 7
            + [f"{SITE_URL}/sponsored.htm"] * 4
            + [None, ""]
        ),
        date_posted=_sample_with_edge_cases(
            rng, f"il y a {rng.randrange(40)} jours", DATE_TEXTS, 0.4
        ),
        details=_sample_with_edge_cases(rng, _generate_card_text(rng), TITLES),
        scraped_at=scrape_start
        + timedelta(minutes=5 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])),
    )


def _generate_clean_row(rng, id):
    price = rng.choice(
        [
            950_000,
            949_999,
            1_000_000,
            900_000,
            round(800_000 * 1.02 ** rng.randrange(40)),
        ]
    )
    return clean_row(
        id,
        price_dh=price,
        surface_m2=rng.choice([90, 90, 90, 90, 88, 92, rng.randrange(1, 300)]),
        category=rng.choice(CATEGORIES),
        title=rng.choice(TITLES),
        city=rng.choice(CITIES),
        district=rng.choice(DISTRICTS),
        rooms=rng.choice([None, 2, 3, 2**31 - 1]),
        bathrooms=rng.choice([None, 1]),
        property_age_years=rng.choice([None] * 30 + [-2, 26]),
        announcement_date=date(2026, 3, 31)
        - timedelta(rng.choice([0, 30, 31, 90, 91, 303, rng.randrange(400)])),
        link=rng.choice(
            [f"{SITE_URL}/old/{id}.htm", f"{SITE_URL}/old/{id // 10}.htm", None]
        ),
        cleaned_at=rng.choice(
            [datetime(2025, 3, 30, 2, 30, 0, 999_999), datetime(2026, 3, 31, 2, 12)]
        ),
    )


def _generate_page(rng, page_id):
    def generate_listing_html():
        lines = [
            "Villa 0600000000",
            "Villas dans Rabat, Agdal",
            f"{rng.randrange(15, 200)} m²",
        ]
        lines += rng.sample(
            [f"{rng.randrange(50, 3000)} 000 DH", f"il y a {rng.randrange(9)} jours"], 2
        )
        return f'<a href="/old/{rng.randrange(300)}.htm"><p>{"<p>".join(lines)}</a>'

    fragments = [generate_listing_html() for _ in range(3)] + rng.choices(
        HTML_FRAGMENTS, k=40
    )
    page_number = rng.choice([1, 2, 3, 4, 5, 6, 10, 11, 50, 51])
    edge_case_queries = [
        "",
        "?p=0",
        "?p=x&p=2",
        "?p=",
        "?up=2",
        "#?p=2",
        "/?p=2",
        "?p=0000000002",
        "?p=٢",
    ]
    query = rng.choice(
        [f"?p={page_number}", f"?p=0{page_number}#top", f"?top=9&p={page_number}&p=1"]
        * 12
        + edge_case_queries
    )
    return {
        "page_id": page_id,
        "crawl_id": rng.choice([1, 1, 2, 3]),
        "url": rng.choice(CATEGORY_URLS)["base_url"] + query,
        "html": _sample_with_edge_cases(
            rng,
            "".join(rng.sample(fragments, len(fragments))),
            ["<p>Aucun résultat</p>"],
            0.05,
        ),
        "fetched_at": datetime(2026, 3, 29, 2, rng.randrange(60)),
    }


def _generate_backup(rng, file_id):
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_terminator,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    for _ in range(rng.randrange(25)):
        row = _generate_staged_row(rng, 0)
        record = [row[field] for field in RAW_FIELDS]
        writer.writerow(
            rng.choice(
                [record] * 12 + [RAW_FIELDS, [], [""], record[:-1], [*record, "extra"]]
            )
        )
        buffer.write(rng.choice([""] * 20 + ['5" tall,"a"b"', "a\rb"]))
    content = buffer.getvalue()
    truncated = content[: rng.randrange(len(content) + 1)]
    return {
        "file_id": file_id,
        "written_on": date(2024, 12, rng.choice([29, 30, 31])),
        "content": rng.choice([content] * 4 + [truncated] * 3 + [content[:-1], None]),
    }

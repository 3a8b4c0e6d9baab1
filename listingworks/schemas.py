"""Explicit schemas for every table the jobs read or write. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(18, 0)
PRICE_CHANGE = DecimalType(19, 0)
UNIT_PRICE = DecimalType(29, 11)


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable column per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW_FIELDS = (
    "category",
    "title",
    "price",
    "city",
    "district",
    "surface",
    "rooms",
    "bathrooms",
    "floor",
    "build_year",
    "link",
    "date_posted",
    "details",
)

CATEGORY_URLS = build_schema(category=TEXT, base_url=TEXT, enabled=BooleanType())
RESULT_PAGES = build_schema(
    page_id=LONG, crawl_id=LONG, url=TEXT, html=TEXT, fetched_at=TIMESTAMP
)
SAVED_PAGES = build_schema(page_id=LONG, crawl_id=LONG, html=TEXT, size_bytes=LONG)
PAGE_MANIFEST = build_schema(
    page_id=LONG, crawl_id=LONG, url=TEXT, fetched_at=TIMESTAMP
)
PAGE_STATUS = build_schema(
    page_id=LONG, crawl_id=LONG, category=TEXT, page_no=INT, status=TEXT
)
FETCHES = build_schema(*PAGE_STATUS, listings=LONG)
PAGE_REPORT = build_schema(
    *PAGE_STATUS, staged=LONG, inserted=LONG, repeated=LONG, rejected=LONG
)
LISTING_SOURCES = build_schema(id=LONG, link=TEXT, page_id=LONG, card_pos=INT)
LISTING_CARDS = build_schema(
    card_id=LONG, category=TEXT, link=TEXT, card_text=TEXT, date_hint=TEXT
)
BACKUP_FILES = build_schema(file_id=LONG, written_on=DATE, content=TEXT)

RAW_RECORDS = build_schema(**dict.fromkeys(RAW_FIELDS, TEXT))
STAGING = build_schema(StructField("id", LONG), *RAW_RECORDS, scraped_at=TIMESTAMP)
CARD_RECORDS = build_schema(*build_schema(page_id=LONG, card_pos=INT), *STAGING)
TRACED_STAGING = build_schema(*CARD_RECORDS, extraction=TEXT)
REJECTED_ROWS = build_schema(*STAGING, reason=TEXT)

BACKUP_POSITION = build_schema(file_id=LONG, written_on=DATE, record_pos=INT)
RESTORED_RECORDS = build_schema(StructField("id", LONG), *BACKUP_POSITION, *RAW_RECORDS)
BROKEN_RECORDS = build_schema(*BACKUP_POSITION, record=TEXT, reason=TEXT)

CLEAN = build_schema(
    id=LONG,
    category=TEXT,
    title=TEXT,
    price_dh=PRICE,
    city=TEXT,
    district=TEXT,
    surface_m2=INT,
    rooms=INT,
    bathrooms=INT,
    floor=INT,
    property_age_years=INT,
    price_per_m2=UNIT_PRICE,
    announcement_date=DATE,
    link=TEXT,
    cleaned_at=TIMESTAMP,
)

LOCATIONS = build_schema(city=TEXT, district=TEXT)
DATES = build_schema(
    date_key=LONG, full_date=DATE, year=INT, month=INT, month_name=TEXT
)
CATEGORIES = build_schema(category_name=TEXT)
FACTS = build_schema(
    id=LONG,
    date_key=LONG,
    category=TEXT,
    price_dh=PRICE,
    city=TEXT,
    district=TEXT,
    surface_m2=INT,
)
FEATURES = build_schema(
    category=TEXT,
    price_dh=PRICE,
    city=TEXT,
    district=TEXT,
    surface_m2=INT,
    rooms=INT,
    bathrooms=INT,
    floor=INT,
    property_age_years=INT,
    price_per_m2=UNIT_PRICE,
)

INPUT_TABLES = {
    "category_urls": CATEGORY_URLS,
    "result_pages": RESULT_PAGES,
    "listing_cards": LISTING_CARDS,
    "staged_listings": STAGING,
    "backup_files": BACKUP_FILES,
    "stored_listings": CLEAN,
    "stored_locations": LOCATIONS,
    "stored_dates": DATES,
    "stored_categories": CATEGORIES,
}

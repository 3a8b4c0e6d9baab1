"""Data quality reports for staged text and consistency checks for the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    create_map,
    desc,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from listingworks.config import (
    NOT_FOUND,
    OTHER_DISTRICT,
    UNKNOWN_DATE,
    UNKNOWN_DISTRICT,
)
from listingworks.functions import phones
from listingworks.functions.dates import calendar_day
from listingworks.functions.numbers import format_percent, rounded_ratio
from listingworks.operators.joins import union_all, union_labelled
from listingworks.operators.warehouse import LOCATION_KEY, join_dimensions
from listingworks.schemas import RAW_FIELDS

# Labels for the tables compared in the reports.
CLEAN_LABEL = "Clean Layer"
FACT_LABEL = "Fact Table"
FEATURE_LABEL = "ML OBT"

EXTRACTED_FIELDS = [
    field for field in RAW_FIELDS if field not in ("category", "link", "details")
]
EXTRA_MISSING_MARKERS = {
    "district": (OTHER_DISTRICT, UNKNOWN_DISTRICT),
    "date_posted": (UNKNOWN_DATE,),
}


def row_counts(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count``, with the table name in ``label_col``."""
    return union_labelled(
        label_col,
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()},
    )


def aggregate_by_location(listings: DataFrame) -> DataFrame:
    """Aggregate facts or features by city and district into the counts and price statistics used for validation."""
    return listings.groupBy(*LOCATION_KEY).agg(
        count("*").alias("listings"),
        count("price_dh").alias("prices"),
        F.sum("price_dh").alias("price_sum"),
        F.min("price_dh").alias("min_p"),
        F.max("price_dh").alias("max_p"),
    )


def layer_counts(clean: DataFrame, fact_totals: DataFrame) -> DataFrame:
    """Return the row counts of the clean and fact tables. A mismatch indicates an incomplete load."""
    counts = {
        CLEAN_LABEL: clean.agg(count("*")),
        FACT_LABEL: fact_totals.agg(_count_listings_where()),
    }
    return union_labelled(
        "layer", {label: df.toDF("row_count") for label, df in counts.items()}
    )


def missing_districts(fact_totals: DataFrame) -> DataFrame:
    """Report the count and percentage of facts with an unknown district per city, by descending total count."""
    total = _count_listings_where()
    unknown = _count_listings_where(col("district") == UNKNOWN_DISTRICT)
    return (
        fact_totals.groupBy("city")
        .agg(
            total.alias("total_listings"),
            unknown.alias("unknown_districts"),
            format_percent(unknown, total).alias("missing_rate"),
        )
        .orderBy(desc("total_listings"), "city")
    )


def orphan_count(fact_totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Count facts with no match in the location dimension, as a single ``orphaned_records`` value."""
    return fact_totals.join(locations, LOCATION_KEY, "left_anti").agg(
        _count_listings_where().alias("orphaned_records")
    )


def orphan_facts(
    facts: DataFrame, locations: DataFrame, dates: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return facts that an inner join with the dimensions would drop, flagging each unmatched dimension."""
    flagged = join_dimensions(facts, locations, dates, categories).select(
        "id",
        *LOCATION_KEY,
        "date_key",
        "category",
        (~col("location_found")).alias("no_location"),
        col("full_date").isNull().alias("no_date"),
        (~col("category_found")).alias("no_category"),
    )
    return flagged.filter(col("no_location") | col("no_date") | col("no_category"))


def price_sanity(fact_totals: DataFrame, feature_totals: DataFrame) -> DataFrame:
    """Return the minimum, maximum and mean price of the fact and feature tables, which should match."""
    metrics = [
        F.min("min_p").alias("min_p"),
        F.max("max_p").alias("max_p"),
        rounded_ratio(F.sum("price_sum"), F.sum("prices"), 2)
        .cast("decimal(20,2)")
        .alias("avg_p"),
    ]
    stats_by_source = {
        FACT_LABEL: fact_totals.agg(*metrics),
        FEATURE_LABEL: feature_totals.agg(*metrics),
    }
    return union_labelled("source", stats_by_source)


def verdicts(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the four validation reports as one row per check: ``observed``, ``expected`` and ``passed``."""

    def select_metrics(report_name: str, side: Column, **checks: Column) -> DataFrame:
        entries = [
            struct(
                lit(name).alias("check_name"),
                value.cast("decimal(22,2)").alias("value"),
            )
            for name, value in checks.items()
        ]
        return reports[report_name].select(
            side.alias("side"), array(*entries).alias("entries")
        )

    def get_comparison_side(label_col: str) -> Column:
        return when(col(label_col) == FACT_LABEL, "observed").otherwise("expected")

    observed = lit("observed")
    expected = lit("expected")
    price_checks = {f"{stat}_price": col(f"{stat}_p") for stat in ("min", "max", "avg")}
    metrics = union_all(
        [
            select_metrics(
                "layer_counts", get_comparison_side("layer"), row_count=col("row_count")
            ),
            select_metrics(
                "orphans", observed, orphaned_records=col("orphaned_records")
            ),
            select_metrics("orphans", expected, orphaned_records=lit(0)),
            select_metrics(
                "price_sanity", get_comparison_side("source"), **price_checks
            ),
            select_metrics(
                "missing_districts",
                observed,
                unknown_districts=coalesce(F.sum("unknown_districts"), lit(0)),
            ),
        ]
    ).select("side", inline("entries"))

    observed_value, expected_value = (
        F.max(when(col("side") == side, col("value"))) for side in (observed, expected)
    )
    passed = when(
        bool_or(col("side") == expected), observed_value.eqNullSafe(expected_value)
    )
    return metrics.groupBy("check_name").agg(
        observed_value.alias("observed"),
        expected_value.alias("expected"),
        passed.alias("passed"),
    )


def extraction_coverage(staged: DataFrame) -> DataFrame:
    """Report missing-value rates by day, category and field. A spike suggests the page layout has changed."""

    def count_missing(field: str) -> Column:
        markers = ("", NOT_FOUND, *EXTRA_MISSING_MARKERS.get(field, ()))
        return count_if(col(field).isNull() | col(field).isin(*markers)).alias(field)

    return (
        staged.groupBy(calendar_day("scraped_at").alias("run_date"), "category")
        .agg(count("*").alias("records"), *map(count_missing, EXTRACTED_FIELDS))
        .unpivot(
            ["run_date", "category", "records"], EXTRACTED_FIELDS, "field", "missing"
        )
        .select("run_date", "category", "field", "records", "missing")
        .withColumn("missing_share", col("missing") / col("records"))
    )


def find_phone_leaks(staged: DataFrame) -> DataFrame:
    """Return masked titles and details that contain phone numbers, counting those title redaction would miss."""
    text = col("text")
    text_by_field = create_map(lit("title"), "title", lit("details"), "details")
    return (
        staged.select("id", explode(text_by_field).alias("field", "text"))
        .filter(phones.has_phone_number(text))
        .select(
            "id",
            "field",
            phones.count_phone_numbers(text).alias("numbers"),
            (
                phones.count_phone_numbers(text)
                - phones.count_redactable_phone_numbers(text)
            ).alias("missed"),
            phones.mask_numbers(text).alias("masked_text"),
        )
    )


def feature_profile(features: DataFrame) -> DataFrame:
    """Profile each numeric feature by category: null count, summary statistics and correlation with price."""
    feature_cols = (
        "surface_m2",
        "rooms",
        "bathrooms",
        "floor",
        "property_age_years",
        "price_per_m2",
    )
    numeric = features.select(
        "category", *(col(name).cast("double") for name in ("price_dh", *feature_cols))
    )
    value = col("value")
    price = when(value.isNotNull(), col("price_dh"))
    both_have_variance = (F.min(value) < F.max(value)) & (F.min(price) < F.max(price))
    correlation = try_divide(
        covar_samp(value, price), stddev_samp(value) * stddev_samp(price)
    )
    return (
        numeric.unpivot(
            ["category", "price_dh"], list(feature_cols), "feature", "value"
        )
        .groupBy("category", "feature")
        .agg(
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            when(both_have_variance, correlation).alias("price_corr"),
        )
    )


def _count_listings_where(condition: Column | bool = True) -> Column:
    """Sum the listing counts of the ``aggregate_by_location`` rows that match ``condition``."""
    return coalesce(F.sum(when(lit(condition), col("listings"))), lit(0))

"""Data quality checks for a cleaned batch: numeric extraction errors and feature drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from listingworks.functions import numbers
from listingworks.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    union_labelled,
)
from listingworks.operators.quantiles import value_bucket
from listingworks.operators.warehouse import with_presence
from listingworks.schemas import PRICE, UNIT_PRICE
from listingworks.scratch import pin

NUMERIC_FEATURES = [
    "price_dh",
    "surface_m2",
    "rooms",
    "bathrooms",
    "floor",
    "property_age_years",
    "price_per_m2",
]
SIDES = ("old", "new")


def find_extraction_mismatches(staged: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return staged prices and surfaces that differ from the amount in the card text, with an ``inserted`` flag.

    Extraction can merge digits from the previous line into a price, and drops the thousands of a surface like ``1 200``.
    """

    def build_comparison(field: str, staged_value: Column, unit: str) -> Column:
        source_value = numbers.parse_amount(col("details"), unit).alias("written_value")
        return struct(
            lit(field).alias("field"),
            staged_value.cast(PRICE).alias("staged_value"),
            source_value,
        )

    price = build_comparison("price", numbers.parse_price(col("price")), "DH")
    surface = build_comparison("surface", numbers.parse_count(col("surface")), "m²")
    comparisons = staged.select("id", inline(array(price, surface)))
    mismatches = comparisons.filter(
        "written_value IS NOT NULL AND written_value IS DISTINCT FROM staged_value"
    )
    return with_presence(mismatches, inserted, ["id"], "inserted")


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return non-null counts, null rates and the exact Kolmogorov-Smirnov ``distance`` per category and feature.

    Cumulative counts are computed across narrow buckets and then within each, so no task sorts a whole category.
    """
    keys = ["category", "feature"]
    unpivoted = (
        union_labelled("side", dict(zip(SIDES, (old, new))))
        .select(
            "side",
            "category",
            *(col(name).cast(UNIT_PRICE) for name in NUMERIC_FEATURES),
        )
        .unpivot(["side", "category"], NUMERIC_FEATURES, "feature", "value")
    )
    counts = unpivoted.groupBy(*keys, "value").agg(
        *(count_if(col("side") == side).alias(side) for side in SIDES)
    )
    counts = pin(counts.withColumn("range", value_bucket()))

    def count_non_null(side: str) -> Column:
        return F.sum(when(col("range").isNotNull(), col(side)).otherwise(0))

    window = Window.partitionBy(*keys)
    bucket_counts = counts.groupBy(*keys, "range").agg(
        *(F.sum(side).alias(side) for side in SIDES)
    )
    offsets = bucket_counts.select(
        *keys,
        "range",
        *(
            (count_non_null(side).over(window.orderBy("range")) - col(side)).alias(
                f"{side}_below"
            )
            for side in SIDES
        ),
        *(count_non_null(side).over(window).alias(f"{side}_total") for side in SIDES),
    )
    bucket_window = Window.partitionBy(*keys, "range").orderBy("value")
    old_cdf, new_cdf = (
        try_divide(
            col(f"{side}_below") + F.sum(side).over(bucket_window), f"{side}_total"
        )
        for side in SIDES
    )
    return (
        join_null_safe(counts, broadcast_if_small(offsets), [*keys, "range"])
        .withColumn("gap", F.abs(old_cdf - new_cdf))
        .groupBy(*keys)
        .agg(
            *(count_non_null(side).alias(f"{side}_values") for side in SIDES),
            *(
                try_divide(F.sum(side) - count_non_null(side), F.sum(side)).alias(
                    f"{side}_null_share"
                )
                for side in SIDES
            ),
            F.max("gap").alias("distance"),
        )
    )

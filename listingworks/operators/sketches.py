"""Approximate aggregations using fixed-size mergeable sketches. Only sketches are shuffled, never the input rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from listingworks.functions.dates import calendar_day
from listingworks.operators.market import CITY_MARKET_KEYS
from listingworks.schemas import DATE, LONG, TEXT, build_schema

LINK_SUMMARIES = build_schema(
    run_date=DATE, category=TEXT, records=LONG, sketch=BinaryType()
)

# 2^15 registers take 16 KB and give a standard error of 0.6%.
HLL_REGISTER_BITS = 15
# A frequent-items sketch's count error is below 3.5 / size of all rows; this keeps it under 1/5 of the minimum share.
ITEMS_TRACKED_PER_SHARE = 20
SKETCH_MERGE_TASKS = 256
MEDIAN_RANK_ACCURACY = 1_000


def daily_link_summaries(staged: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of links per day and category."""
    # Hash links first: the sketch skips empty strings, which must count as links.
    link_hash = when(col("link").isNotNull(), xxhash64("link"))
    return staged.groupBy(calendar_day("scraped_at").alias("run_date"), "category").agg(
        count("*").alias("records"),
        hll_sketch_agg(link_hash, HLL_REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_links(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct link counts per category using only ``daily_link_summaries``.

    A day may have several summaries, one per staging load.
    """
    daily = summaries.groupBy("run_date", "category").agg(
        F.sum("records").alias("records"), hll_union_agg("sketch").alias("sketch")
    )
    cumulative_window = Window.partitionBy("category").orderBy("run_date")
    return daily.select(
        "run_date",
        "category",
        "records",
        hll_sketch_estimate("sketch").alias("day_links"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "links_so_far"
        ),
    )


def frequent_links(staged: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return heavy-hitter links with their estimated sighting counts.

    Includes every link with at least ``min_share`` of the sightings and none with less than half of that.
    Each task builds one frequent-items sketch, and the sketches are merged in two stages.
    """
    top_k = round(2 / min_share)
    sketch_size = round(ITEMS_TRACKED_PER_SHARE / min_share)
    sketches = (
        staged.filter(col("link").isNotNull())
        .select("link", (spark_partition_id() % SKETCH_MERGE_TASKS).alias("merge_task"))
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(link, {sketch_size})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Grouping by a constant returns no rows for empty input, where a global merge would fail.
    merged = sketches.groupBy(lit(True)).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.select(inline("top").alias("link", "sightings"), "total_rows")
    return estimates.filter(col("sightings") >= 0.75 * min_share * col("total_rows"))


def monthly_medians(clean: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of price per square metre by city, category and month.

    Rows with a null ``month_start`` aggregate over all months.
    """
    monthly_keys = [*CITY_MARKET_KEYS, "month_start"]
    prices = clean.select(
        *CITY_MARKET_KEYS,
        trunc("announcement_date", "month").alias("month_start"),
        col("price_per_m2").cast("double"),
    )
    percentiles = percentile_approx("price_per_m2", [0.5, 0.9], MEDIAN_RANK_ACCURACY)
    return prices.groupingSets([monthly_keys, CITY_MARKET_KEYS], *monthly_keys).agg(
        count("*").alias("listings"),
        percentiles[0].alias("p50"),
        percentiles[1].alias("p90"),
    )

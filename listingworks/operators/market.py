"""Market reports over clean listings.

Each report aggregates the listings before applying window functions over days, months, price bands or districts.
This avoids skewed window partitions, even when one city has a third of all listings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    desc,
    grouping_id,
    lag,
    lit,
    pmod,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from listingworks.functions.numbers import float_ratio, rounded_mean
from listingworks.functions.places import district_or_unknown, has_known_location
from listingworks.operators.quantiles import exact_quantiles, value_counts

CITY_MARKET_KEYS = ["city", "category"]
DISTRICT_MARKET_KEYS = ["city", "district", "category"]


def market_totals(clean: DataFrame) -> DataFrame:
    """Compute the listing count and unweighted mean price per square metre by city and district."""
    return clean.groupBy("city", "district").agg(
        F.count("*").alias("listings_count"),
        rounded_mean("price_per_m2").alias("avg_price_m2"),
    )


def market_summary(clean: DataFrame) -> DataFrame:
    """Return ``market_totals`` sorted by descending listing count."""
    return market_totals(clean).orderBy(desc("listings_count"), "city", "district")


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Compute monthly listing count, mean price per square metre and its month-over-month ratio by city and category."""
    month = col("month_start")
    avg_price = col("avg_price_m2")
    monthly = clean.groupBy(
        *CITY_MARKET_KEYS, trunc("announcement_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("listings"),
        float_ratio(F.sum("price_per_m2"), F.count("*")).alias("avg_price_m2"),
    )
    window = Window.partitionBy(*CITY_MARKET_KEYS).orderBy(month)
    prev_avg = when(
        add_months(lag(month).over(window), 1) == month, lag(avg_price).over(window)
    )
    return monthly.withColumn("previous_avg", prev_avg).withColumn(
        "change_ratio", try_divide(avg_price, "previous_avg")
    )


def market_rollup(facts: DataFrame) -> DataFrame:
    """Roll up totals at ``depth`` 0 (grand total), 1 (city), 2 (district) and 3 (category).

    Facts are pre-aggregated at the finest grain, so each is aggregated once rather than once per rollup level.
    """
    base_totals = facts.groupBy(*DISTRICT_MARKET_KEYS).agg(
        F.count("*").alias("listings"),
        F.sum("price_dh").alias("price"),
        F.sum("surface_m2").alias("surface"),
    )
    rolled_up = base_totals.rollup(*DISTRICT_MARKET_KEYS).agg(
        (len(DISTRICT_MARKET_KEYS) - bit_count(grouping_id())).alias("depth"),
        F.sum("listings").alias("listings"),
        F.sum("price").cast("decimal(28,0)").alias("total_price"),
        F.sum("surface").alias("total_surface"),
        float_ratio(F.sum("price"), F.sum("surface")).alias("pooled_price_m2"),
    )
    return rolled_up.select(
        "depth",
        *DISTRICT_MARKET_KEYS,
        "listings",
        "total_price",
        "total_surface",
        "pooled_price_m2",
    )


def district_percentiles(clean: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles of price per square metre by district and category."""
    listings = clean.withColumn("district", district_or_unknown())
    counts = value_counts(
        listings, DISTRICT_MARKET_KEYS, col("price_per_m2").cast("double")
    )
    percentiles = exact_quantiles(
        counts, DISTRICT_MARKET_KEYS, {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )
    return percentiles.withColumnRenamed("n", "listings")


def top_districts_by_unit_price(
    clean: DataFrame, top_n: int = 3, min_listings: int = 5
) -> DataFrame:
    """Return the ``top_n`` districts of each city and category by mean price per square metre."""
    districts = (
        clean.filter(has_known_location())
        .groupBy(*DISTRICT_MARKET_KEYS)
        .agg(
            F.count("*").alias("listings"),
            rounded_mean("price_per_m2").alias("avg_price_m2"),
        )
        .filter(col("listings") >= min_listings)
    )
    rank_window = Window.partitionBy(*CITY_MARKET_KEYS).orderBy(
        desc("avg_price_m2"), desc("listings"), "district"
    )
    rank = row_number().over(rank_window).alias("price_rank")
    ranked = districts.select(
        *CITY_MARKET_KEYS, rank, "district", "listings", "avg_price_m2"
    )
    return ranked.filter(col("price_rank") <= top_n)


def price_bands(clean: DataFrame, band_width: int = 250_000) -> DataFrame:
    """Compute each price band's share and cumulative share of listings by city and category."""
    price = col("price_dh").cast("bigint")
    band_start = (price - pmod(price, lit(band_width))).alias("band_start")
    bands = clean.groupBy(*CITY_MARKET_KEYS, band_start).agg(
        F.count("*").alias("listings")
    )
    window = Window.partitionBy(*CITY_MARKET_KEYS).orderBy("band_start")
    total = F.sum("listings").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return bands.withColumns(
        {
            "share": col("listings") / total,
            "cumulative_share": F.sum("listings").over(window) / total,
        }
    )


def daily_totals(clean: DataFrame) -> DataFrame:
    """Count listings and sum their prices per square metre by city, category and announcement date."""
    return clean.groupBy(*CITY_MARKET_KEYS, "announcement_date").agg(
        F.count("*").alias("listings"), F.sum("price_per_m2").alias("price_sum")
    )


def with_rolling_totals(
    daily: DataFrame, start: int, end: int, count_col: str, mean_col: str
) -> DataFrame:
    """Add a rolling count and mean to ``daily_totals``, over day offsets ``start`` to ``end`` inclusive."""
    window = (
        Window.partitionBy(*CITY_MARKET_KEYS)
        .orderBy(unix_date("announcement_date"))
        .rangeBetween(start, end)
    )
    count = coalesce(F.sum("listings").over(window), lit(0))
    return daily.withColumns(
        {
            count_col: count,
            mean_col: float_ratio(F.sum("price_sum").over(window), count),
        }
    )


def rolling_prices(clean: DataFrame) -> DataFrame:
    """Compute the trailing 30-day listing count and mean price per square metre by city and category."""
    return with_rolling_totals(
        daily_totals(clean), -29, 0, "listings_30d", "avg_price_m2_30d"
    ).drop("price_sum")

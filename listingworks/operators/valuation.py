"""Compare individual listings with their local market, avoiding a pairwise self-join."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    unix_date,
)

from listingworks.functions.numbers import float_ratio
from listingworks.functions.places import has_known_location
from listingworks.operators.joins import broadcast_if_small
from listingworks.operators.market import (
    CITY_MARKET_KEYS,
    DISTRICT_MARKET_KEYS,
    daily_totals,
    with_rolling_totals,
)
from listingworks.operators.quantiles import quantile_neighbours, value_counts
from listingworks.scratch import pin


def underpriced(clean: DataFrame, share: Decimal = Decimal("0.75")) -> DataFrame:
    """Return listings whose price per square metre is below ``share`` of the exact district and category median."""
    listings = clean.filter(has_known_location()).select(
        "id", *DISTRICT_MARKET_KEYS, "price_per_m2"
    )
    counts = value_counts(listings, DISTRICT_MARKET_KEYS, col("price_per_m2"))
    median_bounds = quantile_neighbours(counts, DISTRICT_MARKET_KEYS, {"mid": 0.5})
    # Compare against twice the median, an exact decimal, to avoid rounding errors at the threshold.
    medians = median_bounds.select(
        *DISTRICT_MARKET_KEYS,
        col("n").alias("peers"),
        (col("mid_below") + col("mid_above")).alias("twice_median"),
    )
    median = col("twice_median").cast("double") / 2
    return (
        listings.join(broadcast_if_small(medians), DISTRICT_MARKET_KEYS)
        .filter(col("price_per_m2") * 2 < col("twice_median") * share)
        .select(
            *listings.columns,
            "peers",
            median.alias("median_price_m2"),
            float_ratio(col("price_per_m2"), median).alias("price_ratio"),
        )
    )


def comparables(clean: DataFrame, count: int = 5) -> DataFrame:
    """Return each listing's ``count`` nearest neighbours by surface area within its district and category.

    Ties are broken by latest announcement date, then lowest id. Listings of the same size rank candidates identically,
    so one shortlist is built per size, with an extra entry to allow for self-matches. Only the top ``count + 1``
    listings of that size and of the ``count`` nearest sizes on either side can qualify, so the cost is linear and the
    result is exact.
    """
    size_keys = [*DISTRICT_MARKET_KEYS, "surface_m2"]
    listings = clean.filter(has_known_location())
    recency_window = Window.partitionBy(*size_keys).orderBy(
        desc("announcement_date"), "id"
    )
    candidate_struct = struct(
        "surface_m2", (-unix_date("announcement_date")).alias("age"), "id", "price_dh"
    )
    top_per_size = (
        listings.withColumn("place", row_number().over(recency_window))
        .filter(col("place") <= count + 1)
        .groupBy(*size_keys)
        .agg(collect_list(candidate_struct).alias("offers"))
    )

    def build_ranking_struct(candidate: Column) -> Column:
        return struct(
            F.abs(candidate.surface_m2 - col("surface_m2")).alias("surface_gap"),
            candidate.age.alias("age"),
            candidate.id.alias("comparable_id"),
            candidate.price_dh.alias("comparable_price"),
        )

    size_window = (
        Window.partitionBy(*DISTRICT_MARKET_KEYS)
        .orderBy("surface_m2")
        .rowsBetween(-count, count)
    )
    shortlists = top_per_size.withColumn(
        "nearby", flatten(collect_list("offers").over(size_window))
    ).select(
        *size_keys,
        F.slice(
            sort_array(transform("nearby", build_ranking_struct)), 1, count + 1
        ).alias("shortlist"),
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate.comparable_id != col("id")),
        1,
        count,
    )
    return (
        listings.join(shortlists, size_keys)
        .select("id", posexplode(neighbours).alias("position", "other"))
        .select(
            "id",
            (col("position") + 1).alias("closeness"),
            "other.comparable_id",
            "other.surface_gap",
            "other.comparable_price",
        )
    )


def against_recent_market(
    new_listings: DataFrame, history: DataFrame, days: int = 90
) -> DataFrame:
    """Compare each new listing with its city and category mean in ``history`` over the ``days`` before it was posted.

    The lookup dates are unioned with the daily totals as placeholder rows, so one rolling window covers all of them.
    """
    join_keys = [*CITY_MARKET_KEYS, "announcement_date"]
    listings = pin(new_listings.select("id", *join_keys, "price_per_m2"))
    lookup_dates = (
        listings.filter(col("city").isNotNull()).select(*join_keys).distinct()
    )
    timeline = daily_totals(history).unionByName(lookup_dates, allowMissingColumns=True)
    market_stats = (
        with_rolling_totals(timeline, -days, -1, "market_listings", "market_price_m2")
        .filter(col("listings").isNull())
        .select(*join_keys, "market_listings", "market_price_m2")
    )
    return listings.join(market_stats, join_keys, "left").select(
        "id",
        "announcement_date",
        "price_per_m2",
        coalesce("market_listings", lit(0)).alias("market_listings"),
        "market_price_m2",
        float_ratio(col("price_per_m2"), col("market_price_m2")).alias("price_ratio"),
    )

"""Near-duplicate detection for properties reposted under a different link.

Two listings are a repost pair if they have the same category, city, district, surface and title (ignoring case and
spacing), were announced at most 30 days apart, and the lower price is at least 95% of the higher. The first five
fields form the blocking key, and each block is subdivided into grid cells by date and log price.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    unix_date,
    when,
    xxhash64,
)

from listingworks.operators.graphs import connected_components
from listingworks.operators.joins import broadcast_if_small
from listingworks.parallel import shuffle_partitions
from listingworks.schemas import PRICE_CHANGE
from listingworks.scratch import pin

MAX_DAYS_APART = 30
MIN_PRICE_PERCENT = 95
LISTINGS_PER_SALT = 500

# Price bands are slightly wider or narrower than the tolerance, so rounding in the logarithm cannot affect a match.
# A pair spans at most two adjacent wide bands. Any two prices in one narrow band are within the tolerance.
_LOG_PRICE_TOLERANCE = math.log(100 / MIN_PRICE_PERCENT)
_WIDE_BAND = _LOG_PRICE_TOLERANCE * 1.000001
_NARROW_BAND = _LOG_PRICE_TOLERANCE * 0.999999
# (band, period) offsets for a cell and four of its eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def repost_pairs(clean: DataFrame) -> DataFrame:
    """Return all repost pairs, lower id first, with their date and price differences.

    Only listings in the same or adjacent cells are compared, which keeps the comparisons within a constant factor
    of the pairs returned. Blocks with a hot cell are salted to spread the join across tasks.
    """
    postings = _with_blocking_keys(clean, _WIDE_BAND).withColumn(
        "period", floor(col("day") / (MAX_DAYS_APART + 1))
    )
    candidates = postings.join(broadcast_if_small(_salts_per_block(postings)), "block")

    listing = struct("id", "day", "price", "lowest_match")
    offsets = array(
        *(array(lit(d_band), lit(d_period)) for d_band, d_period in _NEIGHBOUR_OFFSETS)
    )
    offset = col("step")
    salted = candidates.select(
        "block",
        "band",
        "period",
        pmod(xxhash64("id"), "salts").alias("salt"),
        listing.alias("resident"),
    )
    replicated = candidates.withColumn("step", explode(offsets)).select(
        "block",
        (col("band") + offset[0]).alias("band"),
        (col("period") + offset[1]).alias("period"),
        explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
        ((offset[0] == 0) & (offset[1] == 0)).alias("same_cell"),
        listing.alias("visitor"),
    )

    left, right = col("visitor"), col("resident")
    days_apart = F.abs(left.day - right.day)
    prices_match = (left.price >= right.lowest_match) & (
        right.price >= left.lowest_match
    )
    # Repartition explicitly: Spark sizes tasks by input, but this join's cost is dominated by its output.
    join_keys = ["block", "band", "period", "salt"]
    return (
        replicated.repartition(shuffle_partitions(clean.sparkSession), *join_keys)
        .join(salted, join_keys)
        .filter(
            (~col("same_cell") | (left.id < right.id))
            & (days_apart <= MAX_DAYS_APART)
            & prices_match
        )
        .select(
            least(left.id, right.id).alias("id_a"),
            greatest(left.id, right.id).alias("id_b"),
            days_apart.alias("days_apart"),
            F.abs(left.price - right.price).cast(PRICE_CHANGE).alias("price_gap"),
        )
    )


def repost_clusters(clean: DataFrame) -> DataFrame:
    """Label each listing with the minimum id, size and earliest date of its connected component of reposts.

    Pairs are never enumerated. Listings are aggregated by block, narrow band and day, then sessionized within each
    band with a maximum gap of 30 days. Sessions (``stretch``) are the graph's nodes, so the node count per block is
    bounded by the date and price ranges, regardless of how many duplicates the block contains.
    """
    group_keys = ["block", "band", "day"]
    postings = _with_blocking_keys(clean, _NARROW_BAND)
    daily_groups = pin(
        _with_sessions(
            postings.groupBy(*group_keys).agg(
                F.min("id").alias("lowest_id"),
                count("*").alias("listings"),
                F.min("lowest_match").alias("lowest_match"),
                F.max("price").alias("highest_price"),
            )
        )
    )
    roots = connected_components(
        _edges_between_bands(daily_groups.filter("has_other_bands"))
    ).toDF("stretch", "root")
    property_window = Window.partitionBy("property_id")
    properties = (
        daily_groups.join(roots, "stretch", "left")
        .withColumn("property_id", coalesce("root", "stretch"))
        .select(
            *group_keys,
            "property_id",
            F.sum("listings").over(property_window).alias("postings"),
            date_from_unix_date(F.min("day").over(property_window)).alias(
                "first_posted"
            ),
        )
    )
    return postings.join(properties, group_keys).select(
        "id", "property_id", "postings", "first_posted"
    )


def _with_blocking_keys(clean: DataFrame, band_width: float) -> DataFrame:
    """Compute each listing's ``block``, ``band``, ``day`` and minimum matching integer price.

    Listings that are ineligible for matching get a unique block.
    """
    title = trim(regexp_replace(lower("title"), r"\s+", " ")).alias("title")
    can_match = (
        col("city").isNotNull() & col("title").rlike(r"\S") & (col("price_dh") >= 0)
    )
    blocking_key = when(
        can_match, to_json(struct("category", "city", "district", "surface_m2", title))
    )
    postings = clean.select(
        "id",
        expr("bigint(price_dh) AS price"),
        expr(f"(price_dh * {MIN_PRICE_PERCENT} + 99) div 100 AS lowest_match"),
        unhex(sha2(blocking_key.otherwise(col("id").cast("string")), 256)).alias(
            "block"
        ),
        floor(
            log(greatest(col("price_dh").cast("double"), lit(0.5))) / band_width
        ).alias("band"),
        unix_date("announcement_date").alias("day"),
    )
    return pin(postings)


def _salts_per_block(postings: DataFrame) -> DataFrame:
    """Compute the number of ``salts`` for each block with multiple listings, based on its largest cell."""
    cell_counts = postings.groupBy("block", "band", "period").count()
    num_salts = ceil(F.max("count") / LISTINGS_PER_SALT).alias("salts")
    return (
        cell_counts.groupBy("block")
        .agg(num_salts, F.sum("count").alias("listings"))
        .filter("listings > 1")
        .drop("listings")
    )


def _with_sessions(daily_groups: DataFrame) -> DataFrame:
    """Add a session id (``stretch``, the session's minimum listing id) and flag blocks with multiple bands."""
    block_window = Window.partitionBy("block")
    day_window = Window.partitionBy("block", "band").orderBy("day")
    follows_gap = col("day") - lag("day").over(day_window) > MAX_DAYS_APART
    return (
        daily_groups.withColumn(
            "has_other_bands",
            F.min("band").over(block_window) < F.max("band").over(block_window),
        )
        .withColumn("follows_gap", follows_gap)
        .withColumn("gaps", count_if("follows_gap").over(day_window))
        .withColumn(
            "stretch",
            F.min("lowest_id").over(Window.partitionBy("block", "band", "gaps")),
        )
        .drop("follows_gap", "gaps", "lowest_id")
    )


def _edges_between_bands(daily_groups: DataFrame) -> DataFrame:
    """Build edges from each daily group's session to sessions with a matching listing in the two bands below.

    The 30-day windows before and after a group each overlap at most one session per band. If any listing in a window
    matches the group's lowest price, the highest-priced one does too, so a rolling maximum finds the edge.
    """
    band_offset = col("depth")
    replicated = daily_groups.withColumn("depth", explode(lit([0, 1, 2]))).withColumn(
        "band", col("band") - band_offset
    )
    day_window = Window.partitionBy("block", "band").orderBy("day")
    max_price_session = F.max(
        when(band_offset == 0, struct("highest_price", "stretch"))
    )
    candidates = [
        max_price_session.over(day_window.rangeBetween(*bounds))
        for bounds in ((-MAX_DAYS_APART, 0), (0, MAX_DAYS_APART))
    ]
    return (
        replicated.withColumn("sides", array(*candidates))
        .filter(band_offset > 0)
        .withColumn("below", explode("sides"))
        .filter("below.highest_price >= lowest_match")
        .select(col("stretch").alias("node"), col("below.stretch").alias("other"))
    )

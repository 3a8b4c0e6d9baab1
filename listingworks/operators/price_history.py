"""Price history (SCD Type 2) per link, built without sorting all sightings of a hot link in a single task.

Sightings are range-partitioned by link and time into evenly sized partitions (``slice``). Within each partition,
consecutive equal prices form a segment (``piece``). Only links that span partitions need further work: their boundary
segments are merged and their interior segments are renumbered. This affects at most two links per partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from listingworks.operators.fences import with_price
from listingworks.operators.links import LINK_KEYS, with_link_key
from listingworks.parallel import shuffle_partitions
from listingworks.scratch import pin

VERSION_COLUMNS = ["link", "version", "price_dh", "valid_from", "valid_to", "sightings"]
_LINK_SLICE_KEYS = [*LINK_KEYS, "slice"]


def price_history(staged: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return one row per link and price version, valid from its first sighting until the next version starts.

    ``num_partitions`` defaults to the number of shuffle partitions and does not affect the result.
    """
    num_partitions = num_partitions or shuffle_partitions(staged.sparkSession)
    sort_keys = [*LINK_KEYS, "scraped_at", "id"]
    sightings = (
        with_link_key(staged).filter("link IS NOT NULL").select(*sort_keys, "price")
    )
    partitioned = with_price(
        sightings.repartitionByRange(num_partitions, *sort_keys)
    ).withColumn("slice", spark_partition_id())
    segments = pin(
        _price_segments(
            partitioned.filter("price_dh IS NOT NULL").repartitionById(
                num_partitions, "slice"
            )
        )
    )

    boundary_links = segments.groupBy("slice").agg(F.min("link_key").alias("link_key"))
    boundaries = pin(
        _assign_boundary_versions(
            segments.filter(_is_boundary_segment()).join(
                broadcast(boundary_links), "link_key", "left_semi"
            )
        )
    )
    merged_versions = boundaries.groupBy("link", "version", "price_dh").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "slice").alias("valid_to"),
        F.sum("sightings").alias("sightings"),
    )

    offsets = boundaries.filter(col("piece") == 1).select(
        *_LINK_SLICE_KEYS, (col("version") - 1).alias("shift")
    )
    remaining_versions = (
        segments.join(broadcast(offsets), _LINK_SLICE_KEYS, "left")
        .filter(col("shift").isNull() | ~_is_boundary_segment())
        .withColumn("version", col("piece") + coalesce("shift", lit(0)))
    )
    return remaining_versions.select(*VERSION_COLUMNS).unionByName(merged_versions)


def _price_segments(sightings: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices into segments, numbered from 1 per link and partition."""
    window = Window.partitionBy(*_LINK_SLICE_KEYS).orderBy("scraped_at", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = sightings.withColumns(
        {
            "opens": ~lag("price_dh").over(window).eqNullSafe(col("price_dh")),
            "position": row_number().over(window),
            "past_last": count("*").over(unbounded_window) + 1,
        }
    )
    return flagged.filter("opens").select(
        *_LINK_SLICE_KEYS,
        "price_dh",
        row_number().over(window).alias("piece"),
        col("scraped_at").alias("valid_from"),
        lead("scraped_at").over(window).alias("valid_to"),
        (coalesce(lead("position").over(window), "past_last") - col("position")).alias(
            "sightings"
        ),
    )


def _is_boundary_segment() -> Column:
    return (col("piece") == 1) | col("valid_to").isNull()


def _assign_boundary_versions(boundaries: DataFrame) -> DataFrame:
    """Assign versions to boundary segments across partitions. Adjacent segments with equal prices share a version."""
    window = Window.partitionBy(*LINK_KEYS).orderBy("slice", "piece")
    price_changed = ~lag("price_dh").over(window).eqNullSafe(col("price_dh"))
    with_increments = boundaries.withColumns(
        {
            "step": when(col("piece") == 1, price_changed.cast("int")).otherwise(
                col("piece") - 1
            ),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    return with_increments.withColumn("version", F.sum("step").over(window).cast("int"))

"""Deduplicate listings by link.

Deduplication uses aggregation, so each task reduces a hot key, such as a sponsored link, to a single row before
the shuffle. Rows with a null link are treated as distinct.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from listingworks.operators.joins import broadcast_limit

LINK_KEYS = ["link_key", "link"]
# Estimated size of one link key in a broadcast table.
KEY_BYTES_PER_ROW = 32


def with_link_key(df: DataFrame) -> DataFrame:
    """Add ``link_key`` (the link's hash, or the id if the link is null) to group and join on together with ``link``.

    This keeps null-link rows distinct and spread across partitions, and lets sorts compare a number first instead of
    URLs that share a long prefix.
    """
    return df.withColumn(
        "link_key", when(col("link").isNull(), col("id")).otherwise(xxhash64("link"))
    )


def first_per_link(
    df: DataFrame, order_by: Sequence[str] = ("id",), within: Sequence[str] = ()
) -> DataFrame:
    """Return the first row by ``order_by`` for each combination of link and the ``within`` columns."""
    return _deduplicate_by_link(df, min_by, order_by, within)


def latest_per_link(df: DataFrame) -> DataFrame:
    """Return the latest row per link by ``scraped_at``, breaking ties by highest id."""
    return _deduplicate_by_link(df, max_by, ("scraped_at", "id"), ())


def exclude_known_links(deduplicated: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop deduplicated rows whose link is in ``existing``. The anti join reuses the deduplication shuffle."""
    existing_links = with_link_key(existing.filter(col("link").isNotNull())).select(
        *LINK_KEYS
    )
    return deduplicated.join(existing_links, LINK_KEYS, "left_anti")


def exclude_known_ids(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop rows whose id is in ``existing``."""
    return df.join(existing.select("id").filter("id IS NOT NULL"), "id", "left_anti")


def history_touched_by(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Prune a large history to the ids and links that may match the batch, returned in separate rows.

    An anti join cannot broadcast the batch, so it would shuffle the full history on every run. Ids are filtered to
    the batch's range, which allows pruning on Parquet statistics. Links are filtered with a broadcast semi join on
    the batch's keys, which needs only a scan; if the batch is too large to broadcast, all links are kept.

    Raises:
        ValueError: If a batch row has a null id, since it could not be deduplicated when the batch is rerun.
    """
    row_count, id_count, min_id, max_id = batch.agg(
        count("*"), count("id"), F.min("id"), F.max("id")
    ).first()
    if id_count < row_count:
        raise ValueError(f"{row_count - id_count} rows of the batch have no id.")
    links = history.select("link")
    if row_count * KEY_BYTES_PER_ROW <= broadcast_limit(batch.sparkSession):
        batch_keys = broadcast(batch.select(xxhash64("link").alias("key")))
        links = links.join(batch_keys, xxhash64("link") == col("key"), "left_semi")
    return (
        history.select("id")
        .filter(col("id").between(min_id, max_id))
        .unionByName(links, True)
    )


def _deduplicate_by_link(
    df: DataFrame,
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    keys = [*LINK_KEYS, *within]
    values = struct(*(column for column in df.columns if column not in keys))
    return (
        with_link_key(df)
        .groupBy(*keys)
        .agg(agg_func(values, struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )

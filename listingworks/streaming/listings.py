"""Streaming jobs that track individual listings. No watermark is set, so state never expires and late rows are kept.

Every job aggregates each micro-batch by link before joining or writing, so sponsored links do not cause data skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter

from listingworks.config import DEFAULT_RULES, CleaningRules
from listingworks.operators.fences import with_price
from listingworks.operators.joins import broadcast_if_small
from listingworks.operators.links import (
    LINK_KEYS,
    history_touched_by,
    with_link_key,
    exclude_known_links,
)
from listingworks.schemas import (
    LONG,
    PRICE,
    PRICE_CHANGE,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from listingworks.scratch import pin
from listingworks.sources.tables import BatchTable, ChangeLog, Table

NEW_LINKS = build_schema(
    link=TEXT, id=LONG, category=TEXT, price=TEXT, scraped_at=TIMESTAMP
)
PRICE_DROPS = build_schema(
    id=LONG, new_price=PRICE, link=TEXT, stored_price=PRICE, drop_dh=PRICE_CHANGE
)
LISTING_STATES = build_schema(
    link=TEXT,
    latest_id=LONG,
    latest_price=PRICE,
    lowest_price=PRICE,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    sightings=LONG,
)


def emit_new_links(
    sightings_df: DataFrame, stored_df: DataFrame, new_links_table: BatchTable
) -> DataStreamWriter:
    """Write the first sighting of each link that is not already stored to a ``NEW_LINKS`` table."""

    def write_new_links(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = pin(batch_df)
        new_links_table.write(
            exclude_known_links(
                with_link_key(candidates_df),
                history_touched_by(candidates_df, stored_df),
            ),
            batch_id,
        )

    first_sighting = F.min(struct("id", "category", "price", "scraped_at")).alias(
        "first"
    )
    first_sightings_df = _deduplicate_by_key(
        sightings_df.filter(col("link").isNotNull()), ["link"], first_sighting
    ).select("link", "first.*")
    return first_sightings_df.writeStream.outputMode("update").foreachBatch(
        write_new_links
    )


def alert_price_drops(
    sightings_df: DataFrame,
    stored_df: DataFrame,
    alerts_table: BatchTable,
    min_drop_percent: int = 5,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append to a ``PRICE_DROPS`` table when a sale price is at least ``min_drop_percent`` below the stored price.

    Emits one alert per listing and new price.
    """
    new_price = col("new_price")
    stored_price = col("stored_price")
    listings_df = stored_df.select("id", "link", col("price_dh").alias("stored_price"))
    is_price_drop = new_price * 100 <= stored_price * (100 - min_drop_percent)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        price_drops_df = listings_df.join(broadcast_if_small(batch_df), "link").filter(
            is_price_drop
        )
        alerts_table.write(
            price_drops_df.withColumn("drop_dh", stored_price - new_price), batch_id
        )

    prices_df = with_price(sightings_df).select(
        "link", col("price_dh").alias("new_price")
    )
    prices_df = prices_df.filter(
        col("link").isNotNull() & (new_price > rules.price_floor)
    )
    return (
        _deduplicate_by_key(prices_df, ["link", "new_price"])
        .writeStream.outputMode("update")
        .foreachBatch(write_alerts)
    )


def listing_state_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the sink for ``track_listings``. ``sightings`` only increases, so it serves as the version column."""
    return ChangeLog(Table(spark, path, LISTING_STATES), ["link"], "sightings")


def track_listings(
    sightings_df: DataFrame, state_table: ChangeLog, compact_every: int = 100
) -> DataStreamWriter:
    """Maintain each link's latest and lowest price, first and last seen timestamps, and sighting count.

    Aggregates are held in Spark's state store and upserted as cumulative totals, so replaying a batch is idempotent.
    Each batch writes only the links it changed, and the table is compacted every ``compact_every`` batches.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(updates_df)
        if (batch_id + 1) % compact_every == 0:
            state_table.compact()

    latest = F.max(struct("scraped_at", "id", "price_dh"))
    totals_df = (
        with_link_key(with_price(sightings_df.filter(col("link").isNotNull())))
        .groupBy(*LINK_KEYS)
        .agg(
            latest["id"].alias("latest_id"),
            latest["price_dh"].alias("latest_price"),
            F.min("price_dh").alias("lowest_price"),
            F.min("scraped_at").alias("first_seen"),
            latest["scraped_at"].alias("last_seen"),
            count("*").alias("sightings"),
        )
    )
    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _deduplicate_by_key(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit one row per key in the batch where it first appears. The state store tracks seen keys.

    ``dropDuplicates`` would shuffle every row of a hot key to one task, whereas partial aggregation reduces them first.
    In a streaming query, ``current_timestamp`` is the batch timestamp and does not change on replay.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    grouped = df.withColumn("batch_time", current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(is_new.alias("is_new"), *aggregates).filter("is_new").drop("is_new")
    )

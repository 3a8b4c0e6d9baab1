"""Streaming aggregations for crawl and market metrics.

None of the jobs sets a watermark, because late rows must still be counted. State is one row per time window or
location, so it grows with elapsed time rather than with the number of input rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    make_dt_interval,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from listingworks.config import NOT_FOUND
from listingworks.functions.dates import calendar_day, date_key
from listingworks.operators.market import market_totals
from listingworks.schemas import LONG, TEXT, TIMESTAMP, build_schema
from listingworks.sources.tables import KeyedTable, Table

INTAKE_WINDOWS = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    category=TEXT,
    records=LONG,
    without_price=LONG,
    without_city=LONG,
)
CRAWL_SESSIONS = build_schema(
    category=TEXT, first_seen=TIMESTAMP, last_seen=TIMESTAMP, records=LONG
)
MARKET_SUMMARY = build_schema(
    city=TEXT, district=TEXT, listings_count=LONG, avg_price_m2=DecimalType(19, 0)
)


def intake_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink for ``count_intake``, partitioned by day so that a batch rewrites only the affected days."""
    day_key = date_key(calendar_day("window_start")).cast("int")
    return KeyedTable(
        spark, path, INTAKE_WINDOWS, ["window_start", "category"], day_key
    )


def count_intake(
    sightings_df: DataFrame, counts_table: KeyedTable, window_minutes: int = 10
) -> DataStreamWriter:
    """Count total records and records with a missing price or city, per tumbling window and category."""
    price, city = col("price"), col("city")
    counts_df = (
        sightings_df.groupBy(
            window("scraped_at", f"{window_minutes} minutes"), "category"
        )
        .agg(
            count("*").alias("records"),
            count_if(price.isNull() | ~price.rlike("[0-9]")).alias("without_price"),
            count_if(city.isNull() | city.isin("", NOT_FOUND)).alias("without_city"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return counts_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _batch_id: counts_table.upsert(updates_df)
    )


def track_sessions(
    sightings_df: DataFrame, sessions_table: Table, gap_minutes: int = 5
) -> DataStreamWriter:
    """Maintain a ``CRAWL_SESSIONS`` table, sessionizing each category's records on gaps longer than ``gap_minutes``.

    ``session_window`` would sort all rows of a category in one task. Rows in a slot (a tumbling window of
    ``gap_minutes``) always share a session, so the stream only aggregates per slot, then merges slots into sessions.
    """
    slots_df = sightings_df.groupBy(
        "category", window("scraped_at", f"{gap_minutes} minutes")
    ).agg(
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        count("*").alias("records"),
    )

    def overwrite_sessions(all_slots_df: DataFrame, _batch_id: int) -> None:
        sessions_table.replace(_merge_slots_into_sessions(all_slots_df, gap_minutes))

    return slots_df.writeStream.outputMode("complete").foreachBatch(overwrite_sessions)


def track_market(clean_df: DataFrame, summary_table: Table) -> DataStreamWriter:
    """Maintain a ``MARKET_SUMMARY`` table. The state holds exact sums and counts, so history is not rescanned."""
    totals_df = market_totals(clean_df)
    return totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _batch_id: summary_table.replace(batch_df)
    )


def _merge_slots_into_sessions(slots_df: DataFrame, gap_minutes: int) -> DataFrame:
    category_window = Window.partitionBy("category").orderBy("first_seen")
    session_expiry = lag("last_seen").over(category_window) + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        slots_df.withColumn("follows_pause", col("first_seen") > session_expiry)
        .withColumn("session", count_if("follows_pause").over(category_window))
        .groupBy("category", "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("records").alias("records"),
        )
    )

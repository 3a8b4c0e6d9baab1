"""Streaming extraction and load jobs that process files as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from listingworks.config import (
    DEFAULT_RULES,
    NIGHTLY_PAGE_LIMIT,
    NIGHTLY_START,
    CleaningRules,
)
from listingworks.functions.dates import calendar_day
from listingworks.operators.extraction import extract_records
from listingworks.operators.pages import (
    explode_cards,
    read_cards,
    require_addresses,
    tag_pages,
)
from listingworks.plans.clean import clean_incremental
from listingworks.plans.extract import stage_records
from listingworks.plans.load import append_to_warehouse, reconcile_warehouse
from listingworks.plans.nightly import StepHook, finish_run, last_staged_at, run_nightly
from listingworks.sources.folders import exists, write_file
from listingworks.sources.store import Store


def extract_pages(
    pages: DataFrame,
    categories: DataFrame,
    store: Store,
    page_limit: int = NIGHTLY_PAGE_LIMIT,
) -> DataStreamWriter:
    """Extract listing cards from incoming pages and append them to staging for ``finish_run`` to process.

    Pages can arrive out of order, so an empty page does not end pagination. Each micro-batch is one extraction.
    Replays already in staging or the backup are skipped, so a restart never loses or duplicates cards or changes IDs.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_addresses(batch_df)
        name = _batch_name(batch_df, batch_id)
        tagged_df = tag_pages(batch_df, categories.filter("enabled"), page_limit)
        if _check_and_mark_started(store, name) and _was_staged(store, name, tagged_df):
            return
        cards = read_cards(explode_cards(tagged_df)).withColumnRenamed(
            "fetched_at", "scraped_at"
        )
        stage_records(
            store,
            extract_records(cards, keep=["page_id", "card_pos", "scraped_at"]),
            name,
        )

    return pages.writeStream.foreachBatch(stage_batch)


def run_daily(
    pages: DataFrame,
    categories: DataFrame,
    store: Store,
    rules: CleaningRules = DEFAULT_RULES,
    before_step: StepHook | None = None,
) -> DataStreamWriter:
    """Run the nightly pipeline for each calendar day of incoming pages. A day's files must arrive together.

    After a failure, the interrupted run is completed first with its original date, and completed days are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.staging.read().isEmpty():
            finish_run(store, last_staged_at(store), rules, before_step)
        name = _batch_name(batch_df, batch_id)
        fetched_on = calendar_day("fetched_at")
        for (day,) in sorted(batch_df.select(fetched_on).distinct().collect()):
            if not store.raw_backup.for_run(day, name).is_sealed():
                run_time = datetime.combine(day, NIGHTLY_START)
                run_nightly(
                    store,
                    batch_df.filter(fetched_on == day),
                    categories,
                    run_time,
                    rules,
                    before_step,
                    name,
                )

    return pages.writeStream.foreachBatch(process_batch)


def load_incrementally(
    staged_df: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Reconcile the warehouse with the clean table immediately, then clean and load staged rows as they arrive.

    Outlier bounds are computed over a full day's crawl, so its files must arrive together (for example, by renaming
    a completed directory) and the source must not limit files per trigger. A multi-day backlog is still cleaned one
    day at a time. Links and IDs are deduplicated against the clean table, so replays are idempotent and links never
    expire. The producer must never reuse an ID. The fact and feature tables are read only for replayed batches.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_replay = _check_and_mark_started(store, _batch_name(batch_df, batch_id))
        inserted_df = clean_incremental(store.clean, batch_df, rules)
        if is_replay:
            reconcile_warehouse(store, store.clean.read())
        else:
            append_to_warehouse(store, inserted_df)

    reconcile_warehouse(store, store.clean.read())
    # Spark cannot prune columns across foreachBatch, so explicitly drop the card text, by far the widest column.
    return staged_df.drop("details").writeStream.foreachBatch(load_batch)


def _batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across replays and unique across checkpoints."""
    return f"stream-{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _check_and_mark_started(store: Store, batch_name: str) -> bool:
    """Mark the batch as started and return whether a previous attempt had already started it."""
    marker_path = f"{store.root}/checkpoints/begun/{batch_name}"
    if not (already_started := exists(store.spark, marker_path)):
        write_file(store.spark, marker_path, b"")
    return already_started


def _was_staged(store: Store, batch_name: str, tagged_df: DataFrame) -> bool:
    days = tagged_df.select(calendar_day("fetched_at")).distinct().collect()
    is_backed_up = any(
        store.raw_backup.for_run(day, batch_name).is_sealed() for (day,) in days
    )
    return (
        is_backed_up
        or not store.traced_staging.read()
        .filter(col("extraction") == batch_name)
        .isEmpty()
    )

"""Queries for end-to-end pipeline runs, backup and recovery."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from listingworks.config import DEFAULT_RUN_TIME
from listingworks.functions.dates import timestamp_ntz_literal
from listingworks.operators import backups
from listingworks.operators.joins import union_all, union_labelled
from listingworks.operators.links import exclude_known_ids
from listingworks.operators.quality import row_counts
from listingworks.plans.clean import clean_batch
from listingworks.plans.nightly import RunFailed, StepHook, finish_run, run_nightly
from listingworks.plans.publish import WarehouseVersions
from listingworks.plans.recover import rebuild_clean, restore_backups
from listingworks.queries.workspace import (
    DIMENSIONS,
    INPUT_TO_STORE_TABLE,
    create_scratch_store,
    stored_dimensions,
)
from listingworks.schemas import PAGE_REPORT, PRICE, build_schema
from listingworks.scratch import pin
from listingworks.sources.inputs import Inputs

log = logging.getLogger(__name__)


def nightly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the full pipeline on saved pages using a copy of the stored tables, and return the inserted listings."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, "stored_listings", *DIMENSIONS)
    run_nightly(
        store,
        inputs.text_table("result_pages"),
        inputs.table("category_urls"),
        run_time,
    )
    is_current_run = col("cleaned_at") == timestamp_ntz_literal(run_time)
    return exclude_known_ids(
        store.clean.read().filter(is_current_run),
        inputs.table("stored_listings").filter(is_current_run),
    )


def nightly_page_report(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the nightly pipeline and return each page's skip reason or listing outcomes."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, "stored_listings", *DIMENSIONS)
    run_nightly(
        store,
        inputs.text_table("result_pages"),
        inputs.table("category_urls"),
        run_time,
    )
    return store.report("page_report", PAGE_REPORT).read()


def resume_failed_run(
    spark: SparkSession,
    data_dir: str,
    interrupt_before: tuple[str, ...] = ("load", "export"),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Simulate recovery by injecting a failure before each given step in turn, then running to completion.

    Each attempt resumes from the previous attempt's table state. Returns every table's row count after each attempt.
    """
    store = create_scratch_store(Inputs(spark, data_dir), *INPUT_TO_STORE_TABLE)
    attempt_counts = []
    for attempt, hook in enumerate(
        [*map(_make_failure_hook, interrupt_before), None], 1
    ):
        try:
            finish_run(store, run_time, before_step=hook)
        except RunFailed as exc:
            if not isinstance(exc.__cause__, InterruptedError):
                raise
            log.warning("Attempt %d: %s", attempt, exc)
        counts = row_counts(
            "table_name", {name: table.read() for name, table in store.tables.items()}
        )
        attempt_counts.append(pin(counts.select(lit(attempt).alias("attempt"), "*")))
    return union_all(attempt_counts)


def load_warehouse_atomically(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Simulate a failed load between two successful loads, and return the published table totals after each."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, "stored_listings")
    versions = WarehouseVersions(spark, f"{store.root}/published")

    def compute_totals(attempt: int) -> DataFrame:
        agg_exprs = count("*").alias("row_count"), F.sum("price_dh").alias(
            "total_price"
        )
        totals = {
            name: df.to(build_schema(price_dh=PRICE)).agg(*agg_exprs)
            for name, df in versions.read().items()
        }
        return union_labelled("table_name", totals).select(
            lit(attempt).alias("attempt"), "*"
        )

    versions.load(store.clean.read(), stored_dimensions(inputs))
    attempt_totals = [compute_totals(1)]
    clean_batch(store.clean, inputs.table("staged_listings"), run_time)
    try:
        versions.load(store.clean.read(), before_step=_make_failure_hook("features"))
    except InterruptedError as exc:
        log.warning("Attempt 2: %s", exc)
    attempt_totals.append(compute_totals(2))
    versions.load(store.clean.read())
    return union_all([*attempt_totals, compute_totals(3)])


def append_raw_backup(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 3, 29)
) -> DataFrame:
    """Back up rows scraped before ``cutoff``, append the later rows, then read and return the full backup."""
    inputs = Inputs(spark, data_dir)
    backup = create_scratch_store(inputs).raw_backup
    staged_df = inputs.table("staged_listings")
    is_before_cutoff = col("scraped_at") < timestamp_ntz_literal(cutoff)
    backup.append(staged_df.filter(is_before_cutoff))
    backup.append(staged_df.filter(~is_before_cutoff))
    return backup.read()


def restore_raw_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore valid CSV backup records to a staging table and return them. Malformed records are quarantined."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    restore_backups(store, inputs.text_table("backup_files"))
    return store.restored.read().drop("id", "record_pos")


def find_broken_backup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV backups and return the records that a restore would reject, with the reason for each."""
    return backups.broken_records(
        backups.split_records(Inputs(spark, data_dir).text_table("backup_files"))
    )


def rebuild_clean_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost clean table from the CSV backups, one batch per day, and return it."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    rebuild_clean(store, inputs.text_table("backup_files"))
    return store.clean.read()


def _make_failure_hook(before: str) -> StepHook:
    def inject_failure(step: str) -> None:
        if step == before:
            raise InterruptedError(f"Interrupted before the {step} step.")

    return inject_failure

"""Queries that parse, validate and load staged rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from listingworks.config import DEFAULT_RUN_TIME
from listingworks.functions import dates, phones
from listingworks.operators import cleaning, fences, market
from listingworks.operators.links import exclude_known_ids
from listingworks.operators.stable_fences import compute_iterated_fences
from listingworks.plans.clean import (
    clean_backlog,
    clean_batch,
    merge_batch,
    preview_batch,
    quarantine_batch,
)
from listingworks.queries.workspace import create_scratch_store
from listingworks.schemas import CLEAN
from listingworks.sources.inputs import Inputs


def redact_title_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged title in its cleaned form, with the count of redacted phone numbers."""
    title = col("title")
    redaction_columns = [
        phones.redact_title(title).alias("title"),
        phones.count_redactions(title).alias("redactions"),
    ]
    return (
        Inputs(spark, data_dir)
        .table("staged_listings")
        .select("id", *redaction_columns)
    )


def resolve_posted_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the parsed date and the matching parsing rule for each staged date string."""
    parsed = cleaning.type_rows(
        Inputs(spark, data_dir).table("staged_listings"),
        dates.timestamp_ntz_literal(run_time),
    )
    return parsed.select(
        "id",
        dates.date_rule(col("date_posted")).alias("date_rule"),
        "announcement_date",
    )


def parse_staged_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Parse all staged rows into typed columns, without filtering."""
    parsed = cleaning.type_rows(
        Inputs(spark, data_dir).table("staged_listings"),
        dates.timestamp_ntz_literal(run_time),
    )
    return parsed.select(*CLEAN.names).drop("cleaned_at")


def price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and outlier fences per category, treating all staged rows as one batch."""
    return fences.price_fences(_read_priced_rows(spark, data_dir))


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``price_fences`` in a single pass using approximate quartiles."""
    return fences.approximate_price_fences(_read_priced_rows(spark, data_dir))


def iterated_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price fences by iteratively removing outliers until none remain."""
    return compute_iterated_fences(_read_priced_rows(spark, data_dir))


def daily_fence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fence drift and how many rows the daily and overall fences classify differently."""
    return fences.daily_fence_drift(_read_priced_rows(spark, data_dir))


def clean_staged_batch(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Clean all staged rows as one batch into a copy of the clean table, and return the inserted listings."""
    inputs = Inputs(spark, data_dir)
    clean = create_scratch_store(inputs, "stored_listings").clean
    clean_batch(clean, inputs.table("staged_listings"), run_time)
    run_filter = col("cleaned_at") == dates.timestamp_ntz_literal(run_time)
    return exclude_known_ids(
        clean.read().filter(run_filter),
        inputs.table("stored_listings").filter(run_filter),
    )


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged rows in daily batches into a copy of the clean table, and return the inserted listings."""
    inputs = Inputs(spark, data_dir)
    clean = create_scratch_store(inputs, "stored_listings").clean
    clean_backlog(clean, inputs.table("staged_listings"))
    min_id, max_id = (
        inputs.table("staged_listings").agg(F.min("id"), F.max("id")).first()
    )
    replay_filter = col("id").between(min_id, max_id) & (
        col("cleaned_at") == dates.nightly_run_time("cleaned_at")
    )
    return exclude_known_ids(
        clean.read().filter(replay_filter),
        inputs.table("stored_listings").filter(replay_filter),
    )


def clean_and_summarize(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Clean the staged rows and return the market summary of stored and new listings, without updating any table."""
    inputs = Inputs(spark, data_dir)
    return market.market_summary(
        inputs.table("stored_listings").unionByName(incoming_listings(inputs, run_time))
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write rejected staged rows to a quarantine table and return them with their rejection reasons."""
    inputs = Inputs(spark, data_dir)
    quarantine = create_scratch_store(inputs).rejected_rows
    quarantine_batch(
        quarantine,
        inputs.table("staged_listings"),
        inputs.table("stored_listings"),
        run_time,
    )
    return quarantine.read().select("id", "category", "link", "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning rule, per daily batch and category."""
    inputs = Inputs(spark, data_dir)
    validated = cleaning.screen_rows(
        inputs.table("staged_listings"), dates.nightly_run_time("scraped_at")
    )
    return cleaning.cleaning_funnel(validated, inputs.table("stored_listings"))


def upsert_latest_listings(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the staged batch into a copy of the clean table, and return every listing with its merge action."""
    inputs = Inputs(spark, data_dir)
    clean = create_scratch_store(inputs, "stored_listings").clean
    changes = merge_batch(clean, inputs.table("staged_listings"), run_time)
    return clean.read().join(changes, "id", "left").fillna({"action": "unchanged"})


def incoming_listings(inputs: Inputs, run_time: datetime) -> DataFrame:
    """Return the listings that would be inserted by cleaning all staged rows as one batch."""
    return preview_batch(
        inputs.table("staged_listings"), inputs.table("stored_listings"), run_time
    )


def _read_priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fences.with_price(Inputs(spark, data_dir).table("staged_listings"))

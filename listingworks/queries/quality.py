"""Data quality queries for staged text and the loaded warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingworks.config import DEFAULT_RUN_TIME
from listingworks.operators import audits, quality
from listingworks.operators.warehouse import build_facts, build_features
from listingworks.parallel import run_concurrently
from listingworks.plans import load
from listingworks.plans.clean import clean_batch
from listingworks.queries.cleaning import incoming_listings
from listingworks.queries.workspace import DIMENSIONS, create_scratch_store
from listingworks.sources.inputs import Inputs

log = logging.getLogger(__name__)


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, write its four validation reports, and return one result per check."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, *DIMENSIONS)
    clean_df = inputs.table("stored_listings")
    load.load_warehouse(store, clean_df)
    return quality.verdicts(
        load.write_reports(store, load.build_validation_reports(store, clean_df))
    )


def check_layer_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return clean and fact table row counts after cleaning the staged batch and before the next load."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, "stored_listings")
    run_concurrently(
        spark,
        lambda: load.refresh_facts(store, inputs.table("stored_listings")),
        lambda: clean_batch(store.clean, inputs.table("staged_listings"), run_time),
    )
    return quality.layer_counts(
        store.clean.read(), quality.aggregate_by_location(store.facts.read())
    )


def check_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of fact rows with an unknown district per city, ordered by descending listing count."""
    return quality.missing_districts(_fact_totals(Inputs(spark, data_dir)))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with no match in the stored location dimension."""
    inputs = Inputs(spark, data_dir)
    return quality.orphan_count(_fact_totals(inputs), inputs.table("stored_locations"))


def find_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows unmatched in at least one stored dimension, and log how many have no matching location."""
    orphan_count = check_orphans(spark, data_dir).first().orphaned_records
    log.log(
        logging.WARNING if orphan_count else logging.INFO,
        "orphaned_records: %d",
        orphan_count,
    )
    inputs = Inputs(spark, data_dir)
    return quality.orphan_facts(
        build_facts(inputs.table("stored_listings")), *map(inputs.table, DIMENSIONS)
    )


def check_price_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and feature tables, and compare their minimum, maximum and mean prices."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    clean_df = inputs.table("stored_listings")
    run_concurrently(
        spark,
        lambda: load.refresh_facts(store, clean_df),
        lambda: load.refresh_features(store, clean_df),
    )
    return quality.price_sanity(
        quality.aggregate_by_location(store.facts.read()),
        quality.aggregate_by_location(store.features.read()),
    )


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's null count, range and correlation with price, per category."""
    return quality.feature_profile(
        build_features(Inputs(spark, data_dir).table("stored_listings"))
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value rate of each extracted field by day and category."""
    return quality.extraction_coverage(Inputs(spark, data_dir).table("staged_listings"))


def phone_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers in staged titles and card text, including those that title redaction misses."""
    return quality.find_phone_leaks(
        Inputs(spark, data_dir).text_table("staged_listings")
    )


def misread_number_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find staged prices and surface areas that differ from the card text, flagging rows that cleaning inserts."""
    inputs = Inputs(spark, data_dir)
    return audits.find_extraction_mismatches(
        inputs.text_table("staged_listings"), incoming_listings(inputs, run_time)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Measure each numeric feature's drift between stored listings and the newly cleaned batch, per category."""
    inputs = Inputs(spark, data_dir)
    return audits.feature_drift(
        inputs.table("stored_listings"), incoming_listings(inputs, run_time)
    )


def _fact_totals(inputs: Inputs) -> DataFrame:
    return quality.aggregate_by_location(build_facts(inputs.table("stored_listings")))

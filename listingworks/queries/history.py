"""Queries that track listing links across crawls."""

from pyspark.sql import DataFrame, SparkSession

from listingworks.operators import sightings, sketches
from listingworks.operators.price_history import price_history
from listingworks.queries.workspace import create_scratch_table
from listingworks.sources.inputs import Inputs


def dedupe_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged rows by link, reporting how often and when each link was seen."""
    return sightings.deduplicate_sightings(_read_staged(spark, data_dir))


def missed_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored listings with asking price changes that the insert-only load ignores."""
    inputs = Inputs(spark, data_dir)
    return sightings.detect_price_changes(
        inputs.table("staged_listings"), inputs.table("stored_listings")
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's price history as numbered versions with validity periods (SCD Type 2)."""
    return price_history(_read_staged(spark, data_dir))


def listing_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time on the market as the periods of consecutive daily runs in which each link was seen."""
    return sightings.presence_spells(_read_staged(spark, data_dir))


def daily_listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning and removed links per category by comparing each daily crawl with the previous one."""
    return sightings.daily_churn(_read_staged(spark, data_dir))


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small sketch per day and category, and use the sketches to estimate distinct link counts."""
    summaries = create_scratch_table(spark, sketches.LINK_SUMMARIES)
    summaries.append(sketches.daily_link_summaries(_read_staged(spark, data_dir)))
    return sketches.estimate_distinct_links(summaries.read())


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter links, such as sponsored cards and site links, that skew the crawl's quartiles."""
    return sketches.frequent_links(_read_staged(spark, data_dir))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("staged_listings")

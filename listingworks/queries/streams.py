"""Streaming queries that process all available files of a source table and return the output table.

The checkpoint and output table are stored in ``workspace``, which defaults to a new directory. Rerunning a query
with the same workspace resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from listingworks.schemas import CARD_RECORDS
from listingworks.scratch import new_workspace
from listingworks.sources.inputs import Inputs
from listingworks.sources.store import Store
from listingworks.sources.tables import BatchTable, Table
from listingworks.streaming import ingest, listings, monitors
from listingworks.streaming.running import catch_up


def stream_pages_to_records(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Extract staging records from result pages as they arrive."""
    output, checkpoint = _table_and_checkpoint_paths(spark, workspace)
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    job = ingest.extract_pages(
        inputs.text_stream("result_pages"), inputs.table("category_urls"), store
    )
    catch_up(job, checkpoint)
    return store.traced_staging.read().select(*CARD_RECORDS.names).drop("id")


def stream_new_links(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Emit the first occurrence of each link that is not in the stored listings."""
    output, checkpoint = _table_and_checkpoint_paths(spark, workspace)
    inputs = Inputs(spark, data_dir)
    new_links = BatchTable(spark, output, listings.NEW_LINKS)
    job = listings.emit_new_links(
        inputs.stream("staged_listings"), inputs.table("stored_listings"), new_links
    )
    catch_up(job, checkpoint)
    return new_links.read()


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Emit one alert per stored listing and distinct scraped price at least 5% below its stored price."""
    output, checkpoint = _table_and_checkpoint_paths(spark, workspace)
    inputs = Inputs(spark, data_dir)
    alerts = BatchTable(spark, output, listings.PRICE_DROPS)
    job = listings.alert_price_drops(
        inputs.stream("staged_listings"), inputs.table("stored_listings"), alerts
    )
    catch_up(job, checkpoint)
    return alerts.read()


def stream_latest_sightings(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain the latest state of each link, handling out-of-order records."""
    output, checkpoint = _table_and_checkpoint_paths(spark, workspace)
    state_table = listings.listing_state_table(spark, output)
    catch_up(
        listings.track_listings(
            Inputs(spark, data_dir).stream("staged_listings"), state_table
        ),
        checkpoint,
    )
    return state_table.read()


def stream_intake_windows(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count ingested records, and those missing a price or city, per 10-minute window and category."""
    output, checkpoint = _table_and_checkpoint_paths(spark, workspace)
    window_counts = monitors.intake_table(spark, output)
    catch_up(
        monitors.count_intake(
            Inputs(spark, data_dir).stream("staged_listings"), window_counts
        ),
        checkpoint,
    )
    return window_counts.read()


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sessionize crawl activity by category. Gaps between sessions indicate crawler stalls or restarts."""
    output, checkpoint = _table_and_checkpoint_paths(spark, workspace)
    sessions = Table(spark, output, monitors.CRAWL_SESSIONS)
    catch_up(
        monitors.track_sessions(
            Inputs(spark, data_dir).stream("staged_listings"), sessions
        ),
        checkpoint,
    )
    return sessions.read()


def stream_market_summary(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Update the market summary as clean listings arrive."""
    output, checkpoint = _table_and_checkpoint_paths(spark, workspace)
    summary = Table(spark, output, monitors.MARKET_SUMMARY)
    catch_up(
        monitors.track_market(
            Inputs(spark, data_dir).stream("stored_listings"), summary
        ),
        checkpoint,
    )
    return summary.read()


def _table_and_checkpoint_paths(
    spark: SparkSession, workspace: str | None
) -> tuple[str, str]:
    root = workspace or new_workspace(spark)
    return f"{root}/table", f"{root}/checkpoint"

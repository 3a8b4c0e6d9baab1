"""Recovery jobs that populate an empty clean table from raw CSV backups or an external source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from listingworks.config import DEFAULT_RULES, CleaningRules
from listingworks.functions.dates import nightly_run_time
from listingworks.operators import backups, cleaning
from listingworks.parallel import run_concurrently
from listingworks.scratch import pin
from listingworks.sources.store import Store

BACKUP_ORDER = ("written_on", "file_id", "record_pos")


def restore_backups(store: Store, files: DataFrame) -> None:
    """Parse backup files once, write valid records to a staging table, and quarantine malformed records."""
    records = pin(backups.split_records(files))
    valid_records = backups.get_valid_records(records).withColumn(
        "id", monotonically_increasing_id() + 1
    )
    run_concurrently(
        store.spark,
        lambda: store.restored.replace(valid_records),
        lambda: store.broken_records.replace(backups.broken_records(records)),
    )


def rebuild_clean(
    store: Store, files: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Populate an empty clean table from backup files, treating each backup date as one batch."""
    _require_empty_clean_table(store)
    restore_backups(store, files)
    validated = cleaning.screen_rows(
        store.restored.read(), nightly_run_time("written_on"), rules
    )
    store.clean.append(
        cleaning.new_listings(validated, store.clean.read(), rules, BACKUP_ORDER)
    )


def import_clean_listings(store: Store, listings: DataFrame) -> None:
    """Populate an empty clean table with already cleaned listings, e.g. from a database, preserving their ids."""
    _require_empty_clean_table(store)
    store.clean.append(listings)


def _require_empty_clean_table(store: Store) -> None:
    if not store.clean.read().isEmpty():
        raise ValueError(
            f"The clean table at {store.clean.path} is not empty, so ids and links could collide."
        )

"""Idempotent cleaning jobs that load staged rows into the clean table."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from listingworks.config import DEFAULT_RULES, CleaningRules
from listingworks.functions.dates import timestamp_ntz_literal, nightly_run_time
from listingworks.operators import cleaning
from listingworks.operators.links import history_touched_by
from listingworks.parallel import run_concurrently
from listingworks.scratch import pin
from listingworks.sources.tables import Table

# Deduplication keeps the first valid row per link, ordered by whichever of these columns are present.
SIGHTING_ORDER = ("page_id", "card_pos", "id")


def clean_batch(
    clean: Table,
    staged: DataFrame,
    run_time: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Insert a batch's new listings and return all its rows with validation results. Stored rows are never updated."""
    validated, existing = _screen_batch(
        staged, timestamp_ntz_literal(run_time), clean.read(), rules
    )
    clean.append(
        cleaning.new_listings(validated, existing, rules, _sighting_order(staged))
    )
    return validated


def preview_batch(
    staged: DataFrame,
    stored: DataFrame,
    run_time: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the listings that ``clean_batch`` would insert."""
    return cleaning.new_listings(
        *_screen_batch(staged, timestamp_ntz_literal(run_time), stored, rules),
        rules,
        _sighting_order(staged)
    )


def quarantine_uninserted_rows(
    quarantine: Table, validated: DataFrame, clean: DataFrame, run_time: datetime
) -> DataFrame:
    """After ``clean_batch``, quarantine the rows it did not insert, with the reason, and return them as stored."""
    keys = ["id", "scraped_at"]
    earliest, latest = validated.agg(F.min("scraped_at"), F.max("scraped_at")).first()
    if earliest is None:
        return quarantine.read().limit(0)
    batch_filter = col("scraped_at").between(
        timestamp_ntz_literal(earliest), timestamp_ntz_literal(latest)
    )
    inserted = clean.filter(col("cleaned_at") == timestamp_ntz_literal(run_time))
    quarantine.insert_missing(
        cleaning.get_uninserted_rows(validated, inserted, _sighting_order(validated)),
        keys,
        batch_filter,
    )
    return quarantine.read().filter(batch_filter)


def clean_backlog(
    clean: Table, staged: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Backfill as one nightly run per ``scraped_at`` day, each with its own dates and outlier fences."""
    clean.append(_new_listings_by_day(staged, clean.read(), rules))


def clean_incremental(
    clean: Table, staged: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Insert the same listings as ``clean_backlog`` and return them."""
    new_listings = pin(_new_listings_by_day(staged, clean.read(), rules))
    clean.append(new_listings)
    return new_listings


def quarantine_batch(
    quarantine: Table,
    staged: DataFrame,
    stored: DataFrame,
    run_time: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Quarantine the rows that cleaning will reject, with the reason. Must run before the batch is cleaned."""
    quarantine.insert_missing(
        cleaning.rejected_rows(staged, stored, timestamp_ntz_literal(run_time), rules),
        ["id", "scraped_at"],
    )


def merge_batch(
    clean: Table,
    staged: DataFrame,
    run_time: datetime,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert listings with their latest price and return each changed ``id`` with its ``action``.

    The table keeps its old contents until the merged result is fully written.
    """
    stored = clean.read()
    changes = pin(
        cleaning.listing_changes(
            cleaning.screen_rows(staged, timestamp_ntz_literal(run_time), rules),
            stored,
            rules,
        )
    )
    if not changes.isEmpty():
        clean.replace(cleaning.apply_changes(stored, changes))
    return changes.select("id", "action")


def _new_listings_by_day(
    staged: DataFrame, stored: DataFrame, rules: CleaningRules
) -> DataFrame:
    return cleaning.new_listings_by_day(
        *_screen_batch(staged, nightly_run_time("scraped_at"), stored, rules), rules
    )


def _screen_batch(
    staged: DataFrame, run_time: Column, stored: DataFrame, rules: CleaningRules
) -> list[DataFrame]:
    """Return the staged rows with validation results, and the subset of stored rows they could conflict with."""
    actions = partial(cleaning.screen_rows, staged, run_time, rules), partial(
        history_touched_by, staged, stored
    )
    return run_concurrently(staged.sparkSession, *actions)


def _sighting_order(staged: DataFrame) -> list[str]:
    return [column for column in SIGHTING_ORDER if column in staged.columns]

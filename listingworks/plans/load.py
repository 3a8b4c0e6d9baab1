"""Warehouse jobs that load the star schema and the feature table, report on them, and export the clean table."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from listingworks.operators import quality, warehouse
from listingworks.operators.joins import union_all
from listingworks.parallel import run_concurrently
from listingworks.scratch import pin
from listingworks.sources.store import Store

log = logging.getLogger(__name__)


def grow_locations(store: Store, clean: DataFrame) -> None:
    """Insert missing locations into the location dimension."""
    store.locations.insert_missing(
        warehouse.build_location_dimension(clean), warehouse.LOCATION_KEY
    )


def grow_dates(store: Store, clean: DataFrame) -> None:
    """Insert missing announcement dates into the date dimension."""
    store.dates.insert_missing(
        warehouse.build_date_dimension(clean), warehouse.DATE_KEY
    )


def grow_categories(store: Store, clean: DataFrame) -> None:
    """Insert missing categories into the category dimension."""
    store.categories.insert_missing(
        warehouse.build_category_dimension(clean), warehouse.CATEGORY_KEY
    )


def update_dimensions(store: Store, clean: DataFrame) -> None:
    """Insert missing rows into all three dimensions with a single scan of the listings."""
    dim_values = pin(warehouse.dimension_values(clean))
    run_concurrently(
        store.spark,
        *(
            partial(loader, store, dim_values)
            for loader in (grow_locations, grow_dates, grow_categories)
        )
    )


def refresh_facts(store: Store, clean: DataFrame) -> None:
    """Replace the fact table."""
    store.facts.replace(warehouse.build_facts(clean))


def refresh_features(store: Store, clean: DataFrame) -> None:
    """Replace the feature table."""
    store.features.replace(warehouse.build_features(clean))


def load_warehouse(store: Store, clean: DataFrame) -> None:
    """Load all five warehouse tables from the same snapshot of the clean table.

    Dimensions are loaded before facts, so an interrupted load never leaves a fact without its dimension rows
    and can be completed by rerunning it.
    """
    update_dimensions(store, clean)
    run_concurrently(
        store.spark,
        lambda: refresh_facts(store, clean),
        lambda: refresh_features(store, clean),
    )


def reconcile_warehouse(store: Store, clean: DataFrame) -> None:
    """Sync all five tables with the clean table, rewriting facts and features only on a checksum mismatch."""
    update_dimensions(store, clean)
    for table, expected in (
        (store.facts, warehouse.build_facts(clean)),
        (store.features, warehouse.build_features(clean)),
    ):
        if (
            len(
                set(
                    union_all(
                        map(_compute_checksum, (table.read(), expected))
                    ).collect()
                )
            )
            > 1
        ):
            table.replace(expected)


def append_to_warehouse(store: Store, new_listings: DataFrame) -> None:
    """Append new listings without reading existing facts or features. All earlier listings must already be loaded."""
    update_dimensions(store, new_listings)
    run_concurrently(
        store.spark,
        lambda: store.facts.append(warehouse.build_facts(new_listings)),
        lambda: store.features.append(warehouse.build_features(new_listings)),
    )


def export_clean(store: Store, clean: DataFrame) -> int:
    """Overwrite the CSV export with the full clean table and return the row count."""
    row_count = store.clean_export.overwrite(clean)
    log.info("Exported %d listings to %s", row_count, store.clean_export.path)
    return row_count


def build_validation_reports(store: Store, clean: DataFrame) -> dict[str, DataFrame]:
    """Return the four reports that validate the loaded warehouse against the clean table, keyed by name."""
    fact_stats = pin(quality.aggregate_by_location(store.facts.read()))
    return {
        "layer_counts": quality.layer_counts(clean, fact_stats),
        "missing_districts": quality.missing_districts(fact_stats),
        "orphans": quality.orphan_count(fact_stats, store.locations.read()),
        "price_sanity": quality.price_sanity(
            fact_stats, quality.aggregate_by_location(store.features.read())
        ),
    }


def write_reports(
    store: Store, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each report's table and return the stored reports, keyed by name."""
    tables = {
        name: store.report(name, report.schema) for name, report in reports.items()
    }
    run_concurrently(
        store.spark,
        *(partial(tables[name].replace, report) for name, report in reports.items())
    )
    return {name: table.read() for name, table in tables.items()}


def _compute_checksum(rows: DataFrame) -> DataFrame:
    """Return a single row with the row count and a checksum, to detect inserts, deletes and updates."""
    return rows.agg(
        count("*").alias("rows"),
        F.sum(xxhash64(*rows.columns).cast("decimal(20)")).alias("checksum"),
    )

"""Scratch stores that let queries write data without modifying the input directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listingworks.parallel import run_concurrently
from listingworks.scratch import new_workspace
from listingworks.sources.inputs import Inputs
from listingworks.sources.store import Store
from listingworks.sources.tables import Table

# Maps each input table to the store table it is a snapshot of.
INPUT_TO_STORE_TABLE = {
    "staged_listings": "raw_annonces",
    "stored_listings": "annonces",
    "stored_locations": "dim_localisation",
    "stored_dates": "dim_temps",
    "stored_categories": "dim_categories",
}
DIMENSIONS = ("stored_locations", "stored_dates", "stored_categories")


def create_scratch_store(inputs: Inputs, *seed_tables: str) -> Store:
    """Create a store in a new directory with a unique catalog prefix, seeded from the given input tables."""
    root = new_workspace(inputs.spark)
    store = Store(inputs.spark, root, prefix=f"{root.rpartition('/')[2]}_")
    copy_inputs(inputs, store, *seed_tables)
    return store


def copy_inputs(inputs: Inputs, store: Store, *names: str) -> None:
    """Append the given input tables to the corresponding store tables."""
    copy_tasks = (
        partial(store.tables[INPUT_TO_STORE_TABLE[name]].append, inputs.table(name))
        for name in names
    )
    run_concurrently(store.spark, *copy_tasks)


def stored_dimensions(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the three input dimensions, deduplicated and keyed by warehouse table name."""
    return {
        INPUT_TO_STORE_TABLE[name]: inputs.table(name).distinct() for name in DIMENSIONS
    }


def create_scratch_table(spark: SparkSession, schema: StructType) -> Table:
    """Return an empty table in a new scratch directory."""
    return Table(spark, new_workspace(spark), schema)

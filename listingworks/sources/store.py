"""Store layout: four table layers, two CSV directories, quarantine tables and reports under one root."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from listingworks import schemas
from listingworks.sources.csv_folders import CsvFolder
from listingworks.sources.folders import absolute_path
from listingworks.sources.tables import Table

# Table schemas by layer, using the names that BI tools query.
LAYERS = {
    "staging": {"raw_annonces": schemas.STAGING},
    "clean": {"annonces": schemas.CLEAN},
    "bi_schema": {
        "dim_localisation": schemas.LOCATIONS,
        "dim_temps": schemas.DATES,
        "dim_categories": schemas.CATEGORIES,
        "fact_annonces": schemas.FACTS,
    },
    "ml_schema": {"obt_annonces": schemas.FEATURES},
}


class Store:
    """All data persisted between runs. It is stored under ``root``, so any session can resume processing.

    ``prefix`` is prepended to the layer names in the catalog so that multiple stores can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        # The catalog would resolve a relative path against its warehouse directory.
        self.root = absolute_path(spark, root).rstrip("/")
        self.prefix = prefix
        self.tables = {
            name: Table(
                spark, f"{self.root}/{layer}/{name}", schema, f"{prefix}{layer}.{name}"
            )
            for layer, tables in LAYERS.items()
            for name, schema in tables.items()
        }
        self.staging = self.tables["raw_annonces"]
        self.clean = self.tables["annonces"]
        self.locations = self.tables["dim_localisation"]
        self.dates = self.tables["dim_temps"]
        self.categories = self.tables["dim_categories"]
        self.facts = self.tables["fact_annonces"]
        self.features = self.tables["obt_annonces"]

        # Staging with its lineage columns (page, card position, extraction), which are null for manually loaded rows.
        self.traced_staging = Table(spark, self.staging.path, schemas.TRACED_STAGING)
        self.fetches = Table(spark, f"{self.root}/staging/fetches", schemas.FETCHES)
        self.restored = Table(
            spark, f"{self.root}/staging/restored_annonces", schemas.RESTORED_RECORDS
        )
        self.rejected_rows = Table(
            spark, f"{self.root}/quarantine/rejected_rows", schemas.REJECTED_ROWS
        )
        self.broken_records = Table(
            spark, f"{self.root}/quarantine/broken_records", schemas.BROKEN_RECORDS
        )
        self.raw_backup = CsvFolder(
            spark, f"{self.root}/csv/raw_backup", schemas.RAW_RECORDS
        )
        self.clean_export = CsvFolder(
            spark, f"{self.root}/csv/clean_export", schemas.CLEAN
        )

    def create_layers(self) -> None:
        """Register any missing layer databases and tables in the catalog without modifying data."""
        for layer in LAYERS:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
                args={
                    "name": f"{self.prefix}{layer}",
                    "folder": f"{self.root}/{layer}",
                },
            )
        for table in self.tables.values():
            table.declare()

    def report(self, name: str, schema: StructType) -> Table:
        """Return the table that stores the latest version of a report."""
        return Table(self.spark, f"{self.root}/reports/{name}", schema)

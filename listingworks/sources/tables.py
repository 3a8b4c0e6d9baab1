"""Parquet tables with explicit schemas. Concurrent writes to the same table are not supported."""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from listingworks.operators.joins import join_null_safe
from listingworks.schemas import INT, LONG, build_schema
from listingworks.sources.folders import (
    data_file_sizes,
    exists,
    make_folder,
    list_folder,
    read_file,
    write_file,
)

# Spark ignores directories whose names start with an underscore.
REWRITES_DIR = "_rewrites"


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally registered in the catalog as ``name``. It is empty until the first write.

    Data is stored in a single partition, ``state=current``. Dynamic partition overwrite stages the new files and
    swaps them in on job commit, whereas an unpartitioned overwrite deletes the existing data first.

    Rewritten files are stored in a hidden subdirectory, and the files they supersede are retained. ``read`` uses the
    rewritten files, while the catalog and external readers get the same rows from the original files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    name: str | None = None

    @property
    def location(self) -> str:
        """The directory containing the data files."""
        return f"{self.path}/state=current"

    def declare(self) -> None:
        """Register the table in the catalog if needed, without modifying its data."""
        make_folder(self.spark, self.location)
        if not self.spark.catalog.tableExists(self.name):
            self.spark.catalog.createTable(
                self.name, self.location, "parquet", self.schema
            )

    def read(self) -> DataFrame:
        """Read the table's current rows. Later appends are not visible in the result."""
        if self._rewrites():
            return self.read_files(self.files())
        return _read_or_empty(self.spark, self.location, self.schema)

    def files(self) -> dict[str, int]:
        """Return the sizes of the active data files, keyed by path relative to ``location``."""
        rewritten, superseded = self._manifest()
        appended = data_file_sizes(self.spark, self.location)
        return rewritten | {
            file: size for file, size in appended.items() if file not in superseded
        }

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files, whose paths are relative to ``location``."""
        paths = [f"{self.location}/{file}" for file in files]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else _empty_dataframe(self.spark, self.schema)
        )

    def supersede(self, files: Collection[str], df: DataFrame | None) -> None:
        """Rewrite ``files`` from their rows in ``df``, one file per partition. Pass None if they contain no rows.

        The new files and their manifest are staged first, then committed atomically by creating an empty marker file.
        """
        rewritten, superseded = self._manifest()
        outdated = set(files)
        name = f"{len(self._rewrites()) + 1:010d}-{uuid.uuid4().hex}"
        out_dir = f"{self.location}/{REWRITES_DIR}/{name}"
        if df is not None:
            df.write.parquet(out_dir)
        active = {
            file: size for file, size in rewritten.items() if file not in outdated
        }
        active |= {
            f"{REWRITES_DIR}/{name}/{file}": size
            for file, size in data_file_sizes(self.spark, out_dir).items()
        }
        manifest = {
            "rewritten": active,
            "superseded": sorted(superseded | (outdated - rewritten.keys())),
        }
        write_file(
            self.spark, f"{out_dir}/_manifest.json", json.dumps(manifest).encode()
        )
        write_file(self.spark, f"{self.location}/{REWRITES_DIR}/commits/{name}", b"")

    def append(self, df: DataFrame) -> None:
        """Append rows. They become visible on job commit, and task retries do not create duplicates."""
        df.to(self.schema).write.mode("append").parquet(self.location)
        self._refresh_catalog()

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], target_filter: Column | str = "true"
    ) -> None:
        """Insert rows whose keys are not already in the table. Keys must be unique and non-null within ``df``.

        ``target_filter`` restricts the existing rows checked for a match, to avoid a full table scan.
        """
        self.append(
            df.join(
                self.read().filter(target_filter).select(*keys), list(keys), "left_anti"
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. ``df`` may derive from the existing data, which stays readable if the job fails."""
        old_files = self.read().inputFiles()
        _overwrite_partitions(
            df.to(self.schema).withColumn("state", lit("current")), "state", self.path
        )
        if old_files and exists(self.spark, unquote(old_files[0])):
            # The input was empty, so dynamic partition overwrite left the old partition in place.
            self.truncate()
        self._refresh_catalog()

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        _empty_dataframe(self.spark, self.schema).write.mode("overwrite").parquet(
            self.location
        )
        self._refresh_catalog()

    def _rewrites(self) -> list[str]:
        return list_folder(self.spark, f"{self.location}/{REWRITES_DIR}/commits")

    def _manifest(self) -> tuple[dict[str, int], set[str]]:
        """Return the sizes of the active rewritten files and the names of the appended files they supersede."""
        if not (rewrites := self._rewrites()):
            return {}, set()
        manifest = json.loads(
            read_file(
                self.spark,
                f"{self.location}/{REWRITES_DIR}/{rewrites[-1]}/_manifest.json",
            )
        )
        return manifest["rewritten"], set(manifest["superseded"])

    def _refresh_catalog(self) -> None:
        if self.name and self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by shard so that an upsert rewrites only the affected partitions.

    ``shard`` is an integer expression over the keys with a small, fixed range, such as a hash bucket or a day.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    shard: Column

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._read_with_shard().drop("shard")

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. This operation is idempotent."""
        updates_df = (
            updates_df.to(self.schema).withColumn("shard", self.shard).persist()
        )
        try:
            affected_shards = [
                row.shard for row in updates_df.select("shard").distinct().collect()
            ]
            if affected_shards:
                existing_df = self._read_with_shard().filter(
                    col("shard").isin(affected_shards)
                )
                merged_df = join_null_safe(
                    existing_df, updates_df, self.keys, "left_anti"
                ).unionByName(updates_df)
                _overwrite_partitions(
                    merged_df.hint("rebalance", "shard"), "shard", self.path
                )
        finally:
            updates_df.unpersist()

    def _read_with_shard(self) -> DataFrame:
        return _read_or_empty(
            self.spark, self.path, build_schema(*self.schema, shard=INT)
        )


@dataclass(frozen=True)
class BatchTable:
    """A streaming sink partitioned by micro-batch. A replay overwrites its own partition without reading others."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows from all micro-batches."""
        return _read_or_empty(
            self.spark, self.path, build_schema(*self.schema, batch=LONG)
        ).drop("batch")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        _overwrite_partitions(
            df.to(self.schema).withColumn("batch", lit(batch_id)), "batch", self.path
        )


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table with append-only upserts. For each key, the row with the highest ``version`` is current."""

    changes: Table
    keys: Sequence[str]
    version: str

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        latest = max_by(struct(*self.changes.schema.names), self.version)
        return (
            self.changes.read()
            .groupBy(*self.keys)
            .agg(latest.alias("latest"))
            .select("latest.*")
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Append newer row versions. Repeating an upsert does not change the result of ``read``."""
        self.changes.append(updates_df)

    def compact(self) -> None:
        """Rewrite the table, keeping only the latest row for each key."""
        self.changes.replace(self.read())


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"cast(null as {field.dataType.simpleString()}) as `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else _empty_dataframe(spark, schema)
    )


def _overwrite_partitions(df: DataFrame, partition_col: str, path: str) -> None:
    df.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").parquet(path)

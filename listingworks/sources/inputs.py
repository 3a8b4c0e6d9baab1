"""Batch and streaming readers for input tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listingworks.schemas import INPUT_TABLES
from listingworks.sources.folders import size_in_bytes

ROW_GROUP_BYTES = 128 * 2**20


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under a path, overriding the one-week ``maxFileAge`` so late files are not skipped."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
        .parquet(path)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table across all cores, since it may be a single row group read by only one task."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = (
        len(spark.read.schema(df.schema).parquet(path).inputFiles()) < parallelism
    )
    return (
        df.repartition(parallelism)
        if has_few_files and size_in_bytes(spark, path) < ROW_GROUP_BYTES
        else df
    )


@dataclass(frozen=True)
class Inputs:
    """A directory containing one ``NAME.parquet`` file or subdirectory per input table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def text_table(self, name: str) -> DataFrame:
        """Read the full table, repartitioning small inputs to parallelize expensive text parsing."""
        return repartition_if_small(self.table(name), self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream."""
        # The file source requires a directory or glob. Braces make the path a glob that also matches a single file.
        return read_parquet_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", INPUT_TABLES[name]
        )

    def text_stream(self, name: str) -> DataFrame:
        """Read the table as a stream, repartitioning small inputs to parallelize expensive text parsing."""
        return repartition_if_small(self.stream(name), self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

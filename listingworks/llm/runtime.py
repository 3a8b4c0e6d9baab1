"""Utilities for running NumPy and Arrow code in tasks and persisting intermediate tables that survive executor loss."""

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from listingworks.parallel import shuffle_partitions
from listingworks.scratch import new_workspace
from listingworks.sources.folders import hadoop_path, write_file

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark accepts each file name only once, so concurrent jobs must not add the same file.
_SHARE_LOCK = threading.Lock()


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorised UDF that applies ``func`` to batches of Arrow arrays."""
    _prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)
    return arrow_udf(lambda *columns: func(*columns).cast(arrow_type), spark_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow record batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    order_by: Sequence[str] = (),
    num_groups: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key`` and then by ``order_by``.

    Unlike ``applyInArrow``, each call processes many small groups. The caller must bound the group size. Pass
    ``num_groups`` if keys are sequential from 0 and groups are compute-heavy for their size; otherwise Spark would
    coalesce them into a few tasks.
    """
    if num_groups is None:
        partitioned_df = df.repartition(key)
    else:
        num_partitions = min(num_groups, shuffle_partitions(df.sparkSession))
        partitioned_df = df.repartitionById(
            num_partitions, (col(key) % num_partitions).cast("int")
        )
    sorted_df = partitioned_df.sortWithinPartitions(key, *order_by)
    return map_partitions(
        sorted_df,
        lambda batches: map(func, _align_batches_to_groups(batches, key)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty batches and cast the output to ``schema``."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches):
        for table in func(batch for batch in batches if batch.num_rows):
            yield from table.cast(arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no group is split across batches."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[0][key][0].as_py() != keys[0]):
            complete_groups = pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
            yield complete_groups
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a DataFrame that grows with the corpus is never broadcast.

    Spark estimates a saved table's size from its compressed files, which can be 100x smaller than the data in memory.
    """
    return df.hint("merge")


def join_results(
    docs_df: DataFrame, results_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per key, replacing columns with the same names."""
    return docs_df.drop(*(name for name in results_df.columns if name != key)).join(
        prevent_broadcast(results_df), key, "left"
    )


def share_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to current and future executors through shared storage and return its ``SparkFiles`` name."""
    return _share(spark, content, suffix, spark.sparkContext.addFile)


def _share(
    spark: SparkSession, content: bytes, suffix: str, add_file: Callable[[str], None]
) -> str:
    name = f"listingworks-{hashlib.sha256(content).hexdigest()[:24]}{suffix}"
    with _SHARE_LOCK:
        if not any(path.endswith(name) for path in spark.sparkContext.listFiles):
            path = f"{new_workspace(spark)}/{name}"
            write_file(spark, path, content)
            add_file(path)
    return name


def _prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless the session already sets a limit."""
    _share(spark, _build_package_archive(), ".zip", spark.sparkContext.addPyFile)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@cache
def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def save_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory, by default in shared scratch storage, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files are not needed
    after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = path or new_workspace(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


Save = Callable[[DataFrame], DataFrame]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a ``save_table`` function that writes to a temporary directory, which is deleted on exit."""
    temp_dir = new_workspace(spark)
    table_ids = count()
    try:
        yield lambda df: save_table(df, f"{temp_dir}/{next(table_ids)}")
    finally:
        file_system, temp_path = hadoop_path(spark, temp_dir)
        file_system.delete(temp_path, True)

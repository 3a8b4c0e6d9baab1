"""Query entry points with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds one ``NAME.parquet`` file or folder per input table and is never written to. Queries that
write data use a new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module contains reference DuckDB SQL
for the matching query module, which the tests use to verify the Spark results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "runs",
    "cards",
    "cleaning",
    "warehouse",
    "quality",
    "market",
    "history",
    "matching",
    "models",
    "streams",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(importlib.import_module(f"{__name__}.{topic}")).items()
        if inspect.isfunction(member) and not name.startswith("_")
        if "data_dir" in inspect.signature(member).parameters
    }

"""Join and union helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from listingworks.scratch import materialize_with_metric

BROADCAST_LIMIT_SETTING = "spark.listingworks.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20


class Lookup(NamedTuple):
    """A lookup table and whether its measured size is small enough to broadcast."""

    rows: DataFrame
    is_small: bool = False

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is within the limit.

    Spark cannot tell at planning time that an aggregate of a large table is small, and by the time adaptive query
    execution (AQE) detects it, the other side of the join is already being shuffled. A lookup over the limit falls
    back to a shuffle join, where AQE handles skewed keys.
    """
    return checkpoint_lookup(lookup).for_join()


def checkpoint_lookup(lookup: DataFrame) -> Lookup:
    """Checkpoint a lookup table and record whether its size is within the broadcast limit."""
    checkpointed, size_bytes = materialize_with_metric(
        lookup,
        expr(f"sum(octet_length(string(struct(*))) + {8 * len(lookup.columns)})"),
    )
    return Lookup(checkpointed, size_bytes <= broadcast_limit(lookup.sparkSession))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a computed table."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the key columns from ``left``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )

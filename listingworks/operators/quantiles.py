"""Exact quantiles per group, computed without loading a large group into a single task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module computes value counts
first and sorts them directly when cardinality is low, as is typical for prices. At high cardinality, the counts are
aggregated into narrow buckets, and cumulative sums identify the few buckets that contain the target ranks. Only
those buckets are sorted, each independently.

Ranks are zero-based and are passed as SQL expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from listingworks.operators.joins import join_null_safe
from listingworks.scratch import materialize_with_metric

# Maximum number of distinct values, summed over all groups, to sort without bucketing.
DIRECT_SORT_LIMIT = 100_000
# Buckets are evenly spaced on a log scale and 0.2% wide, so a group has at most about 21,000 between 0 and 10^18.
BUCKETS_PER_LOG_UNIT = 512


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct non-null values as ``value``, with their row counts as ``weight``."""
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(count("*").alias("weight"))
    )


def value_bucket() -> Column:
    """Return the log-scale bucket index of ``value``. The mapping is monotonically non-decreasing."""
    return expr(f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_LOG_UNIT})")


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size ``n`` and linearly interpolated quantiles, as doubles, from ``value_counts``."""
    neighbours = quantile_neighbours(counts, keys, quantiles)
    return neighbours.withColumns(interpolate_quantiles(quantiles)).drop(
        *neighbour_ranks(quantiles)
    )


def quantile_neighbours(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``n`` and the values ``NAME_below`` and ``NAME_above`` around each quantile per ``value_counts`` group."""
    ranks = neighbour_ranks(quantiles)
    return (
        ranked_values(counts, keys, list(ranks.values()))
        .groupBy(*keys, "n")
        .agg(*values_at_ranks(ranks))
    )


def ranked_values(
    counts: DataFrame, keys: Sequence[str], target_ranks: Sequence[str]
) -> DataFrame:
    """Add ``rank``, the number of rows in the group with a lower value, and group size ``n`` to ``value_counts``.

    Values that cover none of the ``target_ranks`` may be omitted.
    """
    counts, distinct_count = materialize_with_metric(counts, count("*"))
    if distinct_count <= DIRECT_SORT_LIMIT:
        return _with_weighted_rank(counts, keys, "value")

    bucket_keys = [*keys, "range"]
    bucketed = counts.withColumn("range", value_bucket())
    buckets = _with_weighted_rank(
        bucketed.groupBy(*bucket_keys).agg(F.sum("weight").alias("weight")),
        keys,
        "range",
    )
    buckets = buckets.filter(
        " OR ".join(
            f"{rank} BETWEEN rank AND rank + weight - 1" for rank in target_ranks
        )
    )
    candidates = join_null_safe(
        bucketed,
        buckets.select(*bucket_keys, struct("rank", "n").alias("in_group")),
        bucket_keys,
    )
    ranked = _with_weighted_rank(candidates, bucket_keys, "value")
    return ranked.select(
        *counts.columns, expr("in_group.rank + rank AS rank"), "in_group.n"
    )


def neighbour_ranks(quantiles: Mapping[str, float]) -> dict[str, str]:
    """Build SQL expressions for the floor and ceiling ranks of each quantile of ``n`` values."""
    return {
        f"{name}_{side}": f"{round_fn}((n - 1) * {q}D)"
        for name, q in quantiles.items()
        for side, round_fn in (("below", "floor"), ("above", "ceil"))
    }


def values_at_ranks(ranks: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions over ``ranked_values`` that select the value at each named rank."""
    return [
        expr(f"max(if(rank <= {rank}, value, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]


def interpolate_quantiles(quantiles: Mapping[str, float]) -> dict[str, Column]:
    """Build expressions that linearly interpolate each quantile of ``n`` values between its neighbouring values."""
    return {
        name: expr(
            f"double({name}_below) + (n - 1) * {q}D % 1 * (double({name}_above) - double({name}_below))"
        )
        for name, q in quantiles.items()
    }


def _with_weighted_rank(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``rank``, the cumulative weight of the preceding rows in the group, and ``n``, the group's total weight."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("weight")
    return df.withColumns(
        {
            "rank": weight_sum.over(window) - col("weight"),
            "n": weight_sum.over(unbounded_window),
        }
    )

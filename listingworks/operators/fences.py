"""Price outlier fences based on each category's interquartile range (IQR)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, percentile_approx, when

from listingworks.config import DEFAULT_RULES, CleaningRules
from listingworks.functions.dates import calendar_day
from listingworks.functions.numbers import parse_price
from listingworks.operators import quantiles
from listingworks.scratch import pin

QUARTILES = {"q1": 0.25, "q3": 0.75}
APPROXIMATE_RANK_ACCURACY = 2_000


def with_price(staged: DataFrame) -> DataFrame:
    """Add the parsed price to staged rows as ``price_dh``."""
    return staged.withColumn("price_dh", parse_price(col("price")))


def price_counts(df: DataFrame, keys: Sequence[str], rules: CleaningRules) -> DataFrame:
    """Return the ``value_counts`` of the prices used to compute fences: those above the floor that have a category."""
    grouped = df.filter("category IS NOT NULL").groupBy(
        *keys, expr("bigint(price_dh) AS value")
    )
    return grouped.agg(count(_sale_price(rules)).alias("weight")).filter("weight > 0")


def with_bounds(
    quartiles: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` to rows with ``q1`` and ``q3``."""
    margin = f"{rules.fence_width}D * (q3 - q1)"
    return quartiles.selectExpr(
        "*", f"q1 - {margin} AS lower_bound", f"q3 + {margin} AS upper_bound"
    )


def price_fences(
    df: DataFrame, batch_keys: Sequence[str] = (), rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact quartiles and fences, grouped by ``batch_keys`` and category.

    All prices above the floor are included, even those of duplicate rows and rows that fail other rules.
    """
    keys = [*batch_keys, "category"]
    return _fences_from_counts(price_counts(df, keys, rules), keys, rules)


def approximate_price_fences(
    df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Approximate ``price_fences`` in one pass, using a fixed-size quantile sketch per category."""
    sale_price = _sale_price(rules).cast("double")
    estimates = percentile_approx(
        sale_price, list(QUARTILES.values()), APPROXIMATE_RANK_ACCURACY
    )
    quartile_columns = [
        estimates[position].alias(name) for position, name in enumerate(QUARTILES)
    ]
    grouped = df.filter("category IS NOT NULL").groupBy("category")
    return with_bounds(
        grouped.agg(count(sale_price).alias("prices"), *quartile_columns).filter(
            "prices > 0"
        ),
        rules,
    )


def daily_fence_drift(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return daily fences per category, with counts of outliers and of prices the overall fences classify differently.

    The input is scanned once; all later steps operate on counts of distinct prices.
    """
    keys = ["run_date", "category"]
    counts = pin(
        price_counts(df.withColumn("run_date", calendar_day("scraped_at")), keys, rules)
    )
    # A null run_date marks the rollup over all days.
    overall_counts = counts.groupBy("category", "value").agg(
        F.sum("weight").alias("weight")
    )
    fences = pin(
        _fences_from_counts(
            counts.unionByName(overall_counts, allowMissingColumns=True), keys, rules
        )
    )
    overall_fences = fences.filter(col("run_date").isNull()).select(
        "category",
        col("lower_bound").alias("overall_lower"),
        col("upper_bound").alias("overall_upper"),
    )
    previous_upper = lag("upper_bound").over(
        Window.partitionBy("category").orderBy("run_date")
    )
    daily_fences = fences.filter(col("run_date").isNotNull()).withColumn(
        "previous_upper", previous_upper
    )

    is_inlier = _is_within_bounds("lower_bound", "upper_bound")
    return (
        counts.join(daily_fences.join(overall_fences, "category"), keys)
        .groupBy(*keys, "prices", "lower_bound", "upper_bound", "previous_upper")
        .agg(
            _sum_weight_where(~is_inlier).alias("outliers"),
            _sum_weight_where(
                is_inlier != _is_within_bounds("overall_lower", "overall_upper")
            ).alias("flipped"),
        )
    )


def _sale_price(rules: CleaningRules) -> Column:
    """Return the price if above the floor, else null. Unlike a filter, aggregating this avoids parsing prices twice."""
    return expr(f"if(price_dh > {rules.price_floor}, price_dh, NULL)")


def _fences_from_counts(
    counts: DataFrame, keys: Sequence[str], rules: CleaningRules
) -> DataFrame:
    return with_bounds(
        quantiles.exact_quantiles(counts, keys, QUARTILES).withColumnRenamed(
            "n", "prices"
        ),
        rules,
    )


def _is_within_bounds(lower: str, upper: str) -> Column:
    return col("value").between(col(lower), col(upper))


def _sum_weight_where(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))

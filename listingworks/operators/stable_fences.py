"""IQR outlier removal, iterated until convergence so that extreme prices do not mask milder outliers.

Spark aggregates each category's prices into a histogram, and a single task runs all iterations on it. Only bins
(``cell``) that contain a quartile or a fence affect the result. If such a bin holds multiple distinct prices, it is
split and the category is recomputed. The result is exact, although a task only sees individual prices for a few bins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    octet_length,
    size,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from listingworks.config import DEFAULT_RULES, CleaningRules
from listingworks.operators.fences import QUARTILES, price_counts
from listingworks.operators.joins import Lookup, broadcast_limit, union_all
from listingworks.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from listingworks.scratch import pin, materialize_with_metric

ITERATED_FENCES = build_schema(
    category=TEXT,
    prices=LONG,
    kept=LONG,
    rounds=INT,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
)
# Prices are initially binned by this many leading bits. A split applies the same precision to the bin's value range.
CELL_BITS = 12


def compute_iterated_fences(
    priced: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each category's initial and retained price counts, number of trimming rounds and final IQR fences."""
    counts = price_counts(priced, ["category"], rules)
    counts = counts.withColumn(
        "shift", expr(f"greatest(length(bin(value)) - {CELL_BITS}, 0)")
    )
    is_exact = size("coarse_cells") == 0
    exact_results = []
    lookup_size_expr = F.sum(
        when(~is_exact, octet_length("category") + 16 * size("coarse_cells"))
    )
    while True:
        counts = pin(
            counts.withColumn(
                "cell", expr("shiftleft(shiftright(value, shift), shift)")
            )
        )
        results, lookup_bytes = materialize_with_metric(
            _trim_histograms(counts, rules), lookup_size_expr
        )
        exact_results.append(results.where(is_exact))
        if not lookup_bytes:
            return union_all(exact_results).select(*ITERATED_FENCES.names)
        bins_to_split = results.where(~is_exact).select("category", "coarse_cells")
        split_lookup = Lookup(
            bins_to_split, lookup_bytes <= broadcast_limit(priced.sparkSession)
        ).for_join()
        refined_shift = coalesce(try_element_at("coarse_cells", "cell"), "shift")
        counts = (
            counts.join(split_lookup, "category")
            .withColumn("shift", refined_shift)
            .drop("coarse_cells")
        )


def _trim_histograms(counts: DataFrame, rules: CleaningRules) -> DataFrame:
    """Iteratively trim outliers from each category's histogram.

    A result is approximate if ``coarse_cells``, which maps bins that need splitting to a smaller shift, is non-empty.
    """
    quantiles = np.array(list(QUARTILES.values()))
    iqr_multiplier = rules.fence_width
    schema = build_schema(*ITERATED_FENCES, coarse_cells=MapType(LONG, INT))
    arrow_schema = to_arrow_schema(schema)

    def trim_outliers(histogram: pa.Table) -> pa.Table:
        bins = histogram.sort_by("cell")
        lows, highs, weights = (
            bins[name].to_numpy().astype(float) for name in ("low", "high", "weight")
        )
        ranks = np.append(0, weights.cumsum())
        start = 0
        end = len(bins)
        rounds = 0
        affects_result = np.zeros(len(bins), bool)
        while True:
            positions = (ranks[end] - ranks[start] - 1) * quantiles
            neighbour_ranks = ranks[start] + np.array(
                [np.floor(positions), np.ceil(positions)]
            )
            idx = ranks.searchsorted(neighbour_ranks, "right") - 1
            below, above = (
                lows[idx]
                + (highs[idx] - lows[idx])
                * (neighbour_ranks - ranks[idx])
                / weights[idx]
            )
            q1, q3 = below + positions % 1 * (above - below)
            lower = q1 - iqr_multiplier * (q3 - q1)
            upper = q3 + iqr_multiplier * (q3 - q1)
            inlier_range = max(start, highs.searchsorted(lower)), min(
                end, lows.searchsorted(upper, "right")
            )
            affects_result[idx] = True
            affects_result[inlier_range[0]] |= lows[inlier_range[0]] < lower
            affects_result[inlier_range[1] - 1] |= highs[inlier_range[1] - 1] > upper
            if inlier_range == (start, end):
                break
            (start, end), rounds = inlier_range, rounds + 1
        coarse_bins = [
            (
                bin_row["cell"],
                max((bin_row["high"] - bin_row["low"]).bit_length() - CELL_BITS, 0),
            )
            for bin_row in bins.filter(affects_result & (lows < highs)).to_pylist()
        ]
        row = (
            bins["category"][0].as_py(),
            int(ranks[-1]),
            int(ranks[end] - ranks[start]),
            rounds,
            lower,
            upper,
            coarse_bins,
        )
        return pa.table([[value] for value in row], schema=arrow_schema)

    histograms = counts.groupBy("category", "cell").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("weight"),
    )
    return histograms.groupBy("category").applyInArrow(trim_outliers, schema)

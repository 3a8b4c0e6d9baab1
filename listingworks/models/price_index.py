"""A monthly price index adjusted for the mix of locations and categories.

The log price per square metre is modelled with segment and month fixed effects. The number of segments is unbounded,
so Spark absorbs their effects by demeaning within each segment. This leaves a small linear system with one equation
per month::

    listings[m] * effect[m] - overlap(effect)[m] = deviation[m]

``overlap`` sums, over a month's listings, the mean month effect of each listing's segment. One scan of the segments
applies it to a whole block of trial vectors, so the solver needs only a few scans.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    log,
    struct,
    trunc,
    unix_date,
)

from listingworks.operators.market import DISTRICT_MARKET_KEYS
from listingworks.schemas import DATE, DOUBLE, LONG, build_schema
from listingworks.scratch import pin

PRICE_INDEX = build_schema(month_start=DATE, listings=LONG, price_index=DOUBLE)
DIRECTIONS_PER_SCAN = 64
RELATIVE_RESIDUAL = 1e-13
MIN_NOVELTY = 1e-7

OverlapOperator = Callable[[np.ndarray], np.ndarray]


def price_index(clean: DataFrame) -> DataFrame:
    """Compute the monthly price index, using the month with the most listings as the base (100).

    The index is null for months not connected to the base month through a chain of shared segments.
    """
    segments = pin(_aggregate_segments(clean))
    deviation = F.sum(col("log_sum") - col("listings") * col("segment_mean"))
    months = (
        segments.select("segment_mean", inline("months"))
        .groupBy("month")
        .agg(F.sum("listings").alias("listings"), deviation.alias("deviation"))
        .toArrow()
        .sort_by("month")
    )
    days, listing_counts, deviations = (column.to_numpy() for column in months.columns)
    overlap = partial(_apply_overlap_operator, segments, days)
    index = (
        100 * np.exp(_solve_month_effects(listing_counts, deviations, overlap))
        if len(days)
        else np.empty(0)
    )
    columns = [
        months["month"].cast(pa.date32()),
        months["listings"],
        pa.array(index, from_pandas=True),
    ]
    return clean.sparkSession.createDataFrame(
        pa.table(columns, names=PRICE_INDEX.names), PRICE_INDEX
    )


def _aggregate_segments(clean: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, with an array entry for each month in which it has listings."""
    month = unix_date(trunc("announcement_date", "month")).alias("month")
    return (
        clean.where(col("price_per_m2") > 0)
        .groupBy(*DISTRICT_MARKET_KEYS, month)
        .agg(count("*").alias("listings"), F.sum(log("price_per_m2")).alias("log_sum"))
        .groupBy(*DISTRICT_MARKET_KEYS)
        .agg(
            collect_list(struct("month", "listings", "log_sum")).alias("months"),
            (F.sum("log_sum") / F.sum("listings")).alias("segment_mean"),
        )
        .drop(*DISTRICT_MARKET_KEYS)
    )


def _apply_overlap_operator(
    segments: DataFrame, days: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Apply the overlap operator to each row of ``trials`` by computing partial sums per partition and merging them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(trials.shape)
        for batch in batches:
            cells = batch["months"].flatten()
            segment_idx = batch["months"].value_parent_indices().to_numpy()
            month_idx = days.searchsorted(cells.field("month"))
            listing_counts = cells.field("listings").to_numpy()
            weights = (
                listing_counts / np.bincount(segment_idx, listing_counts)[segment_idx]
            )
            for total, effects in zip(totals, trials):
                segment_means = np.bincount(segment_idx, weights * effects[month_idx])
                total += np.bincount(
                    month_idx, listing_counts * segment_means[segment_idx], len(days)
                )
        yield pa.record_batch(
            {"entry": np.arange(totals.size), "total": totals.ravel()}
        )

    sums = (
        segments.select("months")
        .mapInArrow(sum_partition, "entry long, total double")
        .groupBy("entry")
        .sum("total")
    )
    return sums.toArrow().sort_by("entry").column(1).to_numpy().reshape(trials.shape)


def _solve_month_effects(
    listing_counts: np.ndarray, deviations: np.ndarray, overlap: OverlapOperator
) -> np.ndarray:
    """Solve for the month effects, returning 0 for the base month and NaN for disconnected months.

    Each iteration splits the residual into a block of new search directions and solves over the accumulated
    subspace (Grigori et al., "Enlarged Krylov Subspace Conjugate Gradient Methods for Reducing Communication", 2016).
    """
    is_base = np.arange(len(listing_counts)) == listing_counts.argmax()
    connected = is_base
    while (
        not connected.all()
        and (reachable := overlap(connected[None] * 1.0)[0] > 0).sum() > connected.sum()
    ):
        connected = reachable
    scale = (connected & ~is_base) / np.sqrt(listing_counts)
    split_masks = (
        np.arange(len(listing_counts)) % DIRECTIONS_PER_SCAN
        == np.arange(DIRECTIONS_PER_SCAN)[:, None]
    )

    residual = rhs = scale * deviations
    basis = basis_overlaps = np.zeros((0, len(listing_counts)))
    coefficients = np.zeros(0)
    while np.linalg.norm(residual) > RELATIVE_RESIDUAL * np.linalg.norm(rhs):
        if not len(block := _orthonormalise(split_masks * residual, basis)):
            break
        basis = np.vstack([basis, block])
        basis_overlaps = np.vstack([basis_overlaps, scale * overlap(scale * block)])
        basis_images = basis - basis_overlaps
        coefficients = np.linalg.solve(basis @ basis_images.T, basis @ rhs)
        residual = (scale > 0) * (rhs - coefficients @ basis_images)
    return np.where(connected, scale * (coefficients @ basis), np.nan)


def _orthonormalise(trials: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``trials`` against the orthonormal rows of ``basis``, dropping linearly dependent directions."""
    norms = np.linalg.norm(trials, axis=1)
    trials = trials[norms > 0] / norms[norms > 0, None]
    for _ in range(2):
        _, singular_values, vt = np.linalg.svd(
            trials - trials @ basis.T @ basis, full_matrices=False
        )
        trials = vt[singular_values > MIN_NOVELTY]
    return trials

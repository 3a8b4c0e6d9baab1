"""Exact top-k search by integer inner product, score-at-a-time over an impact-ordered index.

Each index shard stores a posting list per dimension, split into segments of equal quantised impact. A search
accumulates segments in descending impact order (Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed
Impacts", 2006). After each impact tier, it bounds the remaining contribution to every score. Once these bounds
prune all but a few top-k candidates, it terminates early and rescores those candidates exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from listingworks.llm import ragged
from listingworks.llm.runtime import map_groups, save_table

IMPACT_LEVELS = 255
QUERIES_PER_PASS = 256
RESCORE_FRACTION = 1 / 32
ROUNDING_MARGIN = 1e-9
LONG = np.iinfo(np.int64)

SHARDS_SCHEMA = (
    "shard long, vec_ids array<long>, vectors array<array<long>>, step double, "
    "segments array<struct<impact: int, dimension: int, rows: array<int>>>"
)
HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise components to ``floor(scale * x)``. Return null for a null vector or any null or non-finite value."""
    is_valid = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(
        is_valid, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """An index with one row per shard. Vectors and queries have a long ``vec_id`` and an integer array ``vector``.

    Other columns are ignored. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Shorter vectors, including empty ones, are zero-padded.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 4096, path: str | None = None
    ) -> "ImpactIndex":
        """Build the index and save it to ``path``, or to shared storage by default."""
        num_shards = vectors.count() // shard_rows + 1
        sharded = _get_valid_vectors(vectors).withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        return cls(
            save_table(
                map_groups(
                    sharded,
                    "shard",
                    _index_shards,
                    SHARDS_SCHEMA,
                    ["vec_id"],
                    num_shards,
                ),
                path,
            ),
            num_shards,
        )

    def search(
        self, queries: DataFrame, k: int, skip_own: bool = True, block_rows: int = 4096
    ) -> DataFrame:
        """Return up to ``k`` top-scoring hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending id. ``skip_own`` excludes the vector with the query's id. Scores are clamped to
        the int64 range. The result is empty if there are no queries or vectors. Queries are paired with shards in
        blocks of about ``block_rows``, so neither side has to fit in memory on a single machine.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        num_blocks = queries.count() // block_rows + 1
        blocks = _get_valid_vectors(queries).groupBy(
            _hash_partition_id(num_blocks).alias("block")
        )
        blocks = blocks.agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        tile_id = (col("shard") * num_blocks + col("block")).alias("tile")
        shard_side = self.shards.withColumn("block", _explode_partition_ids(num_blocks))
        query_side = blocks.withColumn(
            "shard", _explode_partition_ids(self.shard_count)
        )
        tiles = shard_side.unionByName(query_side, allowMissingColumns=True).select(
            tile_id, "*"
        )
        hits = map_groups(
            tiles,
            "tile",
            partial(_search_tiles, k, skip_own),
            HITS_SCHEMA,
            ["step"],
            self.shard_count * num_blocks,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("vec_id").agg(
        F.max(col("vector").cast("array<long>")).alias("vector")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1).cast("long")))


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width``."""
    sizes = ragged.list_sizes(vectors)
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = ragged.flatten(vectors)
    return matrix[:, :width]


def _index_shards(vectors: pa.RecordBatch) -> pa.Table:
    shard_spans = pairwise(ragged.run_bounds(vectors["shard"]))
    return pa.concat_tables(
        _index_shard(vectors[start:end]) for start, end in shard_spans
    )


def _index_shard(vectors: pa.RecordBatch) -> pa.Table:
    """Build one shard row, with vectors ordered by id and posting segments by descending absolute impact."""
    matrix = _to_matrix(vectors["vector"]).astype(np.float64)
    step = max(np.abs(matrix).max(initial=0) / IMPACT_LEVELS, 1.0)
    quantised = np.rint(matrix / step).astype(np.int32)
    rows, dimensions = np.nonzero(quantised)
    impacts = quantised[rows, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    bounds = ragged.run_bounds(impacts[order], dimensions[order])
    starts = order[bounds[:-1]]
    postings = ragged.as_lists(rows[order], bounds)
    segments = pc.make_struct(
        impacts[starts],
        dimensions[starts],
        postings,
        field_names=["impact", "dimension", "rows"],
    )

    def wrap_in_list(values: pa.Array) -> pa.ListArray:
        return ragged.as_lists(values, np.array([0, len(values)]))

    return pa.table(
        {
            "shard": vectors["shard"][:1],
            "vec_ids": wrap_in_list(vectors["vec_id"]),
            "vectors": wrap_in_list(vectors["vector"]),
            "step": [step],
            "segments": wrap_in_list(segments),
        }
    )


def _search_tiles(k: int, skip_own: bool, tiles: pa.RecordBatch) -> pa.Table:
    """Search each tile (a query block row followed by a shard row), skipping tiles that lack either row."""
    hits = [np.zeros((3, 0), np.int64)]
    for start, end in pairwise(ragged.run_bounds(tiles["tile"])):
        if end - start == 2:
            queries = tiles["queries"][start].values
            shard = _Shard(tiles[start + 1 : end])
            for offset in range(0, len(queries), QUERIES_PER_PASS):
                ids, vectors = queries[offset : offset + QUERIES_PER_PASS].flatten()
                hits += shard.search(
                    ids.to_numpy(),
                    _to_matrix(vectors, shard.vectors.shape[1]),
                    k,
                    skip_own,
                )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


class _Shard:
    def __init__(self, row: pa.RecordBatch):
        """Unpack the segments into tiers by impact magnitude, in descending powers of two."""
        self.ids = ragged.flatten(row["vec_ids"])
        self.vectors = _to_matrix(row["vectors"].flatten())
        impacts, dimensions, postings = row["segments"].flatten().flatten()
        impacts = impacts.to_numpy()
        dimensions = dimensions.to_numpy()
        sizes = ragged.list_sizes(postings)
        residuals = self.vectors.astype(np.float64)
        margin = ROUNDING_MARGIN * np.linalg.norm(residuals, axis=1)
        self.tiers = []
        for start, end in list(pairwise(ragged.run_bounds(np.frexp(impacts)[1]))) or [
            (0, 0)
        ]:
            tier = np.zeros_like(residuals)
            segments = start + ragged.parent_indices(sizes[start:end])
            tier[ragged.flatten(postings[start:end]), dimensions[segments]] = (
                impacts[segments] * row["step"][0].as_py()
            )
            residuals -= tier
            self.tiers.append((tier, np.linalg.norm(residuals, axis=1) + margin))

        codes = np.unique(self.vectors, axis=0, return_inverse=True)[1]
        counts = np.bincount(codes)
        self.earlier_copies = np.empty_like(codes)
        self.earlier_copies[np.argsort(codes, kind="stable")] = ragged.ranges(
            np.zeros_like(counts), counts
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Iterator[np.ndarray]:
        """Yield the top ``k`` hits per query, as arrays whose rows hold query ids, vector ids and scores.

        By the Cauchy-Schwarz inequality, a partial score's error is at most the query norm times the residual norm.
        A vector is pruned once ``k`` others are certain to score higher, or if more than ``k`` duplicates precede it.
        """
        eligible = (self.earlier_copies <= k) & ~(
            skip_own & (query_ids[:, None] == self.ids)
        )
        scores = np.where(eligible, 0.0, -np.inf)
        kth = max(len(self.ids) - k, 0)
        for tier_num, (tier, residual_norms) in enumerate(self.tiers, 1):
            weights = queries.astype(np.float64)
            scores += weights @ tier.T
            max_error = np.outer(np.linalg.norm(weights, axis=1), residual_norms)
            cutoff = np.minimum(
                np.partition(scores - max_error, kth, axis=1)[:, kth], LONG.max
            )
            candidates = (
                scores + max_error
                >= np.where(cutoff > LONG.min, cutoff, np.finfo(np.float64).min)[
                    :, None
                ]
            )
            done = (
                candidates.sum(axis=1) <= max(k, RESCORE_FRACTION * len(self.ids))
            ) | (tier_num == len(self.tiers))
            if done.any():
                yield self._rescore(query_ids[done], queries[done], candidates[done], k)
                query_ids = query_ids[~done]
                queries = queries[~done]
                scores = scores[~done]
            if not len(queries):
                return

    def _rescore(
        self, query_ids: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        score_bound = (
            np.linalg.norm(queries, axis=1).max()
            * np.linalg.norm(self.vectors, axis=1).max()
        )
        dtype = np.int64 if score_bound < LONG.max / 2 else object
        hits = []
        for query_id, query, indices in zip(
            query_ids, queries.astype(dtype), map(np.flatnonzero, candidates)
        ):
            scores = np.clip(
                self.vectors[indices].astype(dtype) @ query, LONG.min, LONG.max
            ).astype(np.int64)
            top_k = np.argsort(~scores, kind="stable")[:k]
            hits.append(
                [np.full(len(top_k), query_id), self.ids[indices[top_k]], scores[top_k]]
            )
        return np.hstack(hits)

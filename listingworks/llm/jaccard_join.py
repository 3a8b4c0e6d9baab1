"""Cluster documents by exact Jaccard similarity of their word n-grams, using a blocked sparse matrix product.

Multiplying the document-by-shingle incidence matrix by its transpose gives every pairwise overlap. Most overlaps
are too small to reach the threshold, and are pruned using bounds derived from the set sizes:

1. Shuffle the matrix in column blocks to compute each shingle's document frequency.
2. Apply prefix filtering: with shingles ordered from rare to common, similar documents must share one early enough
   that the rest can reach the threshold. Columns with the same minimum document id form a *family*, and a document
   is assigned to the families of the shared columns in its prefix. Most documents have none.
3. Multiply each family's rows in tiles of bounded size, emitting spanning edges rather than all pairs.
4. For a family too large for one tile, first multiply only the diagonal tiles, adding the same hub document to
   each. Then multiply only the rows outside its largest component with the other blocks.

Hashes only assign rows to tiles, so a collision can only add a candidate. Overlaps use the actual shingle bytes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from listingworks.llm import ragged
from listingworks.llm.components import connected_components
from listingworks.llm.overlap_tiles import overlap_counts, find_component_roots
from listingworks.llm.runtime import (
    Save,
    prevent_broadcast,
    map_batches,
    map_groups,
    save_table,
    temporary_tables,
    sanitised_text,
)
from listingworks.llm.words import (
    SAMPLE_FRACTION,
    Words,
    bucket_count,
    find_frequent_ngrams,
)

TEXT_BYTES_PER_COLUMN_BLOCK = 8 * 2**20
SHINGLES_PER_ROW_BLOCK = 2**18

COLUMN_BLOCKS_SCHEMA = "block long, columns array<int>, doc_ids array<long>"
SHARED_COUNTS_SCHEMA = "doc_id long, holders long, family long, count long"
MATRIX_ROWS_SCHEMA = "doc_id long, size long, words binary, families array<struct<family: long, max_partner: long>>"
EDGES_SCHEMA = "doc_id long, other long"


@dataclass(frozen=True)
class _Similarity:
    """Shingle size and Jaccard threshold. Two sets match if ``denominator * intersection >= numerator * union``."""

    words: int
    numerator: int
    denominator: int

    def max_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the largest set size that can match a set of ``size``, given ``overlap`` shared elements."""
        return overlap * (self.numerator + self.denominator) // self.numerator - size


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_rows: int = 256,
    sample_fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles are n-grams of ``shingle_words`` ASCII-lowercased words, and a shorter text forms a single shingle.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the
    component. ``block_rows`` and ``sample_fraction`` affect only performance, never the result.

    Other columns are ignored. Null or blank texts have no shingles and no matches, and texts are never truncated.
    The threshold is inclusive. Rows with a null id have no matches and a null component. Rows with the same id
    belong to the same component. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0.001 <= threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be from 0.001 to 1."
        )
    similarity = _Similarity(
        shingle_words, *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = docs.select("doc_id", sanitised_text().alias("text"))
    with temporary_tables(docs.sparkSession) as save:
        rows = save(_build_matrix_rows(texts, similarity, sample_fraction, save))
        roots = _cluster_rows(
            rows.dropna(subset=["doc_id", "words"]), similarity, block_rows, save
        )
        return save_table(
            rows.join(roots, "doc_id", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("other", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the rows with the smallest id in each group from ``near_duplicate_groups``, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = groups.filter(col("component_id") != col("doc_id")).select("doc_id")
    return docs.join(prevent_broadcast(duplicate_ids), "doc_id", "left_anti")


def _build_matrix_rows(
    texts: DataFrame, similarity: _Similarity, sample_fraction: float, save: Save
) -> DataFrame:
    """Compute each document's shingle set ``size`` and ``families``, keeping its ``words`` only if it has a family.

    Frequent shingles would skew their column block, so they are excluded from the shuffle and ranked last.
    """
    valid_docs = texts.dropna(subset="doc_id")
    frequent = find_frequent_ngrams(
        valid_docs, similarity.words, sample_fraction, lower=True
    )
    partition_batch = partial(
        _partition_columns,
        similarity,
        frequent,
        bucket_count(valid_docs, TEXT_BYTES_PER_COLUMN_BLOCK),
    )
    counts = map_groups(
        map_batches(valid_docs, partition_batch, COLUMN_BLOCKS_SCHEMA),
        "block",
        _count_shared_columns,
        SHARED_COUNTS_SCHEMA,
    )
    shared_counts = (
        counts.groupBy("doc_id", "holders", "family")
        .agg(F.sum("count").alias("count"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("holders", "family", "count"))).alias(
                "shared"
            )
        )
    )
    joined = texts.join(prevent_broadcast(save(shared_counts)), "doc_id", "left")
    return map_batches(
        joined, partial(_choose_families, similarity, frequent), MATRIX_ROWS_SCHEMA
    )


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the tokenized texts, plus the row index and hash of each text's distinct shingles."""
    words = Words.of(pc.ascii_lower(texts))
    rows, starts, ends = words.grams(shingle_words, keep_short=True)
    hashes = words.hashes(starts, ends).view(np.int64)
    candidates = ragged.duplicate_indices(hashes ^ rows)
    codes = (
        words.spell(starts[candidates], ends[candidates])
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, first_indices = np.unique(
        rows[candidates] * len(candidates) + codes, return_index=True
    )
    duplicates = np.delete(candidates, first_indices)
    return words, np.delete(rows, duplicates), np.delete(hashes, duplicates)


def _partition_columns(
    similarity: _Similarity, frequent: pa.Table, blocks: int, batch: pa.RecordBatch
) -> pa.Table:
    """Partition a batch's matrix entries into one row per column block, with 32-bit column ids within each block."""
    _, rows, hashes = _shingle_sets(batch["text"], similarity.words)
    is_rare = ~np.asarray(pc.is_in(hashes, frequent["gram"]))
    rows, hashes = rows[is_rare], hashes[is_rare]
    block_ids = ((hashes >> 32) % blocks).astype(np.min_scalar_type(blocks))
    order = np.argsort(block_ids, kind="stable")
    bounds = ragged.run_bounds(block_ids[order])
    return pa.table(
        {
            "block": block_ids[order[bounds[:-1]]],
            "columns": ragged.as_lists(hashes[order].astype(np.int32), bounds),
            "doc_ids": ragged.as_lists(batch["doc_id"].take(rows[order]), bounds),
        }
    )


def _count_shared_columns(blocks: pa.RecordBatch) -> pa.Table:
    """Count each document's shared columns, grouped by document frequency and family (minimum document id)."""
    columns = np.repeat(
        blocks["block"].to_numpy() << 32, ragged.list_sizes(blocks["columns"])
    )
    columns += ragged.flatten(blocks["columns"])
    order = np.argsort(columns)
    doc_ids = ragged.flatten(blocks["doc_ids"])[order]
    bounds = ragged.run_bounds(columns[order])
    doc_freqs = np.diff(bounds)
    families = np.minimum.reduceat(doc_ids, bounds[:-1])
    is_shared = doc_freqs > 1
    entries = {
        "doc_id": doc_ids[np.repeat(is_shared, doc_freqs)],
        "holders": np.repeat(doc_freqs[is_shared], doc_freqs[is_shared]),
        "family": np.repeat(families[is_shared], doc_freqs[is_shared]),
    }
    counts = (
        pa.table(entries)
        .group_by(list(entries), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "count"})


def _choose_families(
    similarity: _Similarity, frequent: pa.Table, batch: pa.RecordBatch
) -> pa.Table:
    """Assign documents to families by prefix filtering their shared columns, ordered from rare to common.

    The overlap of two documents is at most the number of columns remaining from their first shared column onwards.
    This limits the set size of any match in that column's family to ``max_partner``.
    """
    words, rows, hashes = _shingle_sets(batch["text"], similarity.words)
    sizes = np.bincount(rows, minlength=len(batch))
    ranks = pc.index_in(hashes, frequent["gram"]).fill_null(-1).to_numpy()
    frequent_idx = np.flatnonzero(ranks >= 0)
    frequent_idx = frequent_idx[np.argsort(ranks[frequent_idx])]
    rare_counts = batch["shared"].flatten()

    doc_idx = np.concatenate(
        [ragged.parent_indices(ragged.list_sizes(batch["shared"])), rows[frequent_idx]]
    )
    order = np.argsort(doc_idx, kind="stable")
    families = np.concatenate(
        [
            rare_counts.field("family"),
            frequent["holder"].to_numpy()[ranks[frequent_idx]],
        ]
    )[order]
    offsets = ragged.sizes_to_bounds(
        np.concatenate([rare_counts.field("count"), np.ones_like(frequent_idx)])[order]
    )
    doc_idx = doc_idx[order]
    max_overlap = np.minimum(
        offsets[np.searchsorted(doc_idx, doc_idx, "right")] - offsets[:-1],
        sizes[doc_idx],
    )
    in_prefix = (
        max_overlap * similarity.denominator >= sizes[doc_idx] * similarity.numerator
    )

    candidates = {
        "row": doc_idx,
        "family": families,
        "max_partner": similarity.max_partner(sizes[doc_idx], max_overlap),
    }
    memberships = (
        pa.table(candidates)
        .filter(in_prefix)
        .group_by(["row", "family"], use_threads=False)
    )
    memberships = (
        memberships.aggregate([("max_partner", "max")])
        .rename_columns(list(candidates))
        .sort_by("row")
    )
    bounds = np.searchsorted(memberships["row"].to_numpy(), np.arange(len(batch) + 1))
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "words": pc.if_else(np.diff(bounds) > 0, words.texts(), None),
            "families": ragged.as_lists(
                memberships.drop_columns("row").to_struct_array().combine_chunks(),
                bounds,
            ),
        }
    )


def _cluster_rows(
    rows: DataFrame, similarity: _Similarity, block_rows: int, save: Save
) -> DataFrame:
    """Map matched documents to their component's smallest id (``other``), deduplicating rows before multiplying."""
    rows = rows.withColumn("digest", unhex(sha2("words", 256)))
    first_row = min_by(struct("doc_id", "size", "words", "families"), "doc_id")
    distinct_rows = save(
        rows.groupBy("digest").agg(first_row.alias("first")).select("digest", "first.*")
    )
    canonical_ids = distinct_rows.select("digest", col("doc_id").alias("other"))
    duplicate_edges = rows.join(canonical_ids, "digest").select("doc_id", "other")

    members = save(_family_members(distinct_rows, block_rows, save))
    large_families = members.filter(col("blocks") > 1)
    hubs = (
        large_families.filter("is_hub")
        .drop("block")
        .join(save(large_families.select("family", "block").distinct()), "family")
    )
    diagonal_edges = _find_similarity_edges(
        members.unionByName(hubs), ["family", "block"], lit(True), similarity
    )
    roots = connected_components(duplicate_edges.unionByName(diagonal_edges))
    if large_families.isEmpty():
        return roots
    return connected_components(
        roots.unionByName(
            _link_remaining_rows(large_families, roots, similarity, block_rows, save)
        )
    )


def _family_members(distinct_rows: DataFrame, block_rows: int, save: Save) -> DataFrame:
    """Return the (document, family) pairs that pass the size filter, hashed into each family's row ``blocks``."""
    members = distinct_rows.select("doc_id", "size", "words", inline("families"))
    family_stats = members.groupBy("family").agg(
        count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest"),
        max_by("doc_id", col("max_partner") / col("size")).alias("hub"),
        _block_count(block_rows).alias("blocks"),
    )
    return (
        members.join(save(family_stats.filter(col("count") > 1)), "family")
        .filter(
            (col("max_partner") >= col("smallest")) & (col("size") <= col("largest"))
        )
        .withColumns(
            {"block": _hash_block_id("blocks"), "is_hub": col("doc_id") == col("hub")}
        )
        .select("family", "blocks", "block", "is_hub", "doc_id", "size", "words")
    )


def _link_remaining_rows(
    large_families: DataFrame,
    roots: DataFrame,
    similarity: _Similarity,
    block_rows: int,
    save: Save,
) -> DataFrame:
    """Find edges by comparing the rows outside each family's largest component with all of the family's blocks."""
    labelled_rows = large_families.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("other", "doc_id")
    )
    component_sizes = labelled_rows.groupBy("family", "root").count()
    largest_components = save(
        component_sizes.groupBy("family").agg(max_by("root", "count").alias("main"))
    )
    remaining_rows = save(
        labelled_rows.join(largest_components, "family").filter(
            col("root") != col("main")
        )
    )
    block_counts = save(
        remaining_rows.groupBy("family").agg(
            _block_count(block_rows).alias("stray_blocks")
        )
    )

    def explode_block_ids(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    left = remaining_rows.join(block_counts, "family").withColumn(
        "stray_block", _hash_block_id("stray_blocks")
    )
    left = left.withColumn("block", explode_block_ids("blocks"))
    right = large_families.join(block_counts, "family").withColumn(
        "stray_block", explode_block_ids("stray_blocks")
    )
    tiles = left.unionByName(right, allowMissingColumns=True)
    return _find_similarity_edges(
        tiles, ["family", "stray_block", "block"], col("root").isNotNull(), similarity
    )


def _block_count(block_rows: int) -> Column:
    return ceil(
        greatest(count("*") / block_rows, F.sum("size") / SHINGLES_PER_ROW_BLOCK)
    )


def _hash_block_id(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col))


def _find_similarity_edges(
    rows: DataFrame, tile_cols: list[str], is_probe: Column, similarity: _Similarity
) -> DataFrame:
    """Compare each tile's probe rows with all of its rows and return a spanning forest of the matches."""
    tiles = rows.select(
        xxhash64(*tile_cols).alias("tile"),
        "doc_id",
        "size",
        "words",
        is_probe.alias("probes"),
    )
    return map_groups(tiles, "tile", partial(_link_tiles, similarity), EDGES_SCHEMA)


def _link_tiles(similarity: _Similarity, tiles: pa.RecordBatch) -> pa.Table:
    words = Words.of(tiles["words"])
    rows, starts, ends = words.grams(similarity.words, keep_short=True)
    columns = words.spell(starts, ends).dictionary_encode().indices.to_numpy()
    sizes = tiles["size"].to_numpy()
    is_probe = np.asarray(tiles["probes"])
    entry_bounds = np.searchsorted(rows, np.arange(len(tiles) + 1))
    roots = np.arange(len(tiles))
    for start, end in pairwise(ragged.run_bounds(tiles["tile"])):
        entries = slice(entry_bounds[start], entry_bounds[end])
        probe_rows = np.flatnonzero(is_probe[start:end])
        overlaps = overlap_counts(
            rows[entries] - start, columns[entries], is_probe[start:end]
        )
        src, dst = np.nonzero(
            sizes[start:end]
            <= similarity.max_partner(sizes[start + probe_rows, None], overlaps)
        )
        roots[start:end] = start + find_component_roots(
            probe_rows[src], dst, end - start
        )
    edges = pa.table({"doc_id": tiles["doc_id"], "other": tiles["doc_id"].take(roots)})
    return edges.filter(pc.not_equal(edges["doc_id"], edges["other"]))

"""Remove exact and near-duplicate lines with a partition-based edit distance similarity join.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains one of them unchanged
at a nearby position. Each line is indexed by its segments and length class, and probes the index with the few
substrings that could be a segment of a line no longer than itself (Li et al., "PASS-JOIN: A Partition-based Method for
Similarity Joins", 2011). Only lines that share a bucket are fetched and verified.

Oversized buckets, such as that of a common prefix, are not compared pairwise. All their lines contain the segment, so
it is removed and the remainders are partitioned again. This would cause heavy fan-out for lines that share most of
their segments, so their buckets are verified in tiles of bounded size instead.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from listingworks.llm import ragged
from listingworks.llm.edit_distance import bounded_distance
from listingworks.llm.runtime import (
    Save,
    prevent_broadcast,
    join_results,
    map_groups,
    save_table,
    temporary_tables,
    sanitised_text,
)
from listingworks.operators.joins import union_all

MAX_EDITS = 8
WIDTH_STEP = 4
SIGNATURE_WORDS = 4
PAIRS_PER_PASS = 2**17
NOT_BLANK = r"[^\x20\x09-\x0D]"
MATCHES_SCHEMA = (
    "doc_id long, line_no int, source_doc_id long, source_line_no int, edits int"
)


class _Segment(NamedTuple):
    """The position of a substring used to index or probe a segment. ``start`` is zero-based."""

    segment: int
    start: Column
    width: Column


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 3, min_length: int = 30, bucket_limit: int = 2000
) -> DataFrame:
    """Remove from ``text`` every line that equals an earlier line or is within ``max_edits`` edits of one.

    Lines are split on line feeds, numbered from 0 and ordered by document id, then line number. They are compared
    against the original input, and edit distance is measured in code points. Lines shorter than ``min_length`` match
    only exact duplicates, and blank lines are always kept. ``bucket_limit`` affects performance, never the result.

    Adds ``n_lines`` (non-blank lines), ``n_removed`` and ``near_matches``, which gives the earliest matching line for
    the first occurrence of each near duplicate. Null and empty texts are unchanged, and lines are never truncated for
    comparison. Rows with a null id are not deduplicated. Rows that share an id count as one document: they are not
    duplicates of each other, and retain the same line numbers. Empty input returns an empty DataFrame.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}.")
    lines = (
        docs.dropna(subset="doc_id")
        .select(
            "doc_id", posexplode(split(sanitised_text(), "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(NOT_BLANK))
        .withColumns({"scope": lit(0).cast("long"), "rest": lit(None).cast("string")})
    )
    with temporary_tables(docs.sparkSession) as save:
        index = save(_build_index(lines, max_edits, min_length))
        source = struct("source_doc_id", "source_line_no", "edits").alias("source")
        matches = _find_near_matches(
            lines, index, max_edits, bucket_limit, save
        ).select("doc_id", "line_no", source)
        results = save_table(
            _aggregate_line_results(
                index.select("doc_id", "line_no").unionByName(matches, True)
            )
        )
    return _rebuild_texts(join_results(docs, results))


def _find_near_matches(
    lines: DataFrame, index: DataFrame, max_edits: int, bucket_limit: int, save: Save
) -> DataFrame:
    """Find each line's earliest near match in every bucket it belongs to.

    After the first iteration, ``scope`` is the key of the parent bucket and ``rest`` is the line's remaining text.
    """
    matches = []
    while True:
        entries = index.select(
            "doc_id", "line_no", "scope", posexplode("keys").alias("slot", "key")
        )
        sizes = entries.groupBy("key").agg(
            count("*").alias("size"), F.min("slot").alias("first_slot")
        )
        shared_keys = sizes.filter((col("size") > 1) & (col("first_slot") <= max_edits))
        buckets = save(
            shared_keys.select("key", ceil(col("size") / bucket_limit).alias("blocks"))
        )
        candidates = entries.join(prevent_broadcast(buckets), "key").groupBy(
            "doc_id", "line_no", "scope"
        )
        candidates = save(
            candidates.agg(
                collect_set(struct("key", "slot", "blocks")).alias("buckets")
            )
        )
        members = save(
            lines.join(
                prevent_broadcast(candidates), ["doc_id", "line_no", "scope"]
            ).distinct()
        )
        separable = save(_separable_buckets(candidates))
        members = (
            _with_widths(members, max_edits)
            .select("*", inline("buckets"))
            .drop("buckets")
        )
        if separable.isEmpty():
            return union_all([*matches, _verify_in_tiles(members, max_edits)])

        members = _with_segment(members, max_edits).join(
            separable.withColumn("separable", lit(True)), "key", "left"
        )
        should_split = col("separable").isNotNull() & (col("cut.width") > 0)
        matches.append(_verify_in_tiles(members.filter(~should_split), max_edits))
        lines = save(_remove_segment(members.filter(should_split)))
        index = save(_build_index(lines, max_edits, min_length=0))


def _separable_buckets(lines: DataFrame) -> DataFrame:
    """Return the keys of oversized buckets whose lines are, on average, in at most one other oversized bucket."""
    oversized = lines.select(
        F.filter("buckets", lambda bucket: bucket.blocks > 1).alias("crowded")
    )
    entries = oversized.select(
        size("crowded").alias("copies"), explode("crowded.key").alias("key")
    )
    return (
        entries.groupBy("key")
        .agg(avg("copies").alias("copies"))
        .filter(col("copies") <= 2)
        .select("key")
    )


def _verify_in_tiles(members: DataFrame, max_edits: int) -> DataFrame:
    """Hash-partition each bucket into its ``blocks`` (usually one) and verify each pair of blocks as a tile."""
    own_block = pmod(xxhash64("doc_id", "line_no"), col("blocks"))
    other_block = col("other")
    tile = xxhash64(
        "key", least(own_block, other_block), greatest(own_block, other_block)
    ).alias("tile")
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiles = replicated.select(tile, "doc_id", "line_no", "line", "slot")
    return map_groups(
        tiles,
        "tile",
        partial(_verify_candidates, max_edits),
        MATCHES_SCHEMA,
        ["doc_id", "line_no"],
    )


def _content() -> Column:
    return coalesce("rest", "line")


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width for a line length, rounded down so that most lines probe a single length class."""
    width = (greatest(length, lit(0)) / (max_edits + 1)).cast("int")
    return when(width < 2 * WIDTH_STEP, width).otherwise(width - width % WIDTH_STEP)


def _with_widths(lines: DataFrame, max_edits: int) -> DataFrame:
    length = col("length")
    widths = {
        "own_width": _segment_width(length, max_edits),
        "lower_width": _segment_width(length - max_edits, max_edits),
    }
    return lines.withColumn("length", F.length(_content())).withColumns(widths)


def _build_segments(width: Column, max_edits: int) -> list[_Segment]:
    """Return the segments of the given width, followed by their shifted variants.

    Leading segments are anchored to the start of the line and the others to its end. At least one unchanged segment
    has no more edits on either side than it has segments on that side, which bounds its shift.
    """
    segments, shifted = [], []
    for segment in range(max_edits + 1):
        segments_after = max_edits - segment
        start = (
            width * segment
            if segment <= segments_after
            else col("length") - width * (segments_after + 1)
        )
        max_shift = min(segment, segments_after)
        segments.append(_Segment(segment, start, width))
        shifted += [
            _Segment(segment, start + shift, width)
            for shift in range(-max_shift, max_shift + 1)
            if shift
        ]
    return segments + shifted


def _build_index(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return each line's first occurrence, with bucket ``keys`` instead of text. Its own segment keys come first."""

    def build_keys(width: Column) -> Column:
        parts = [
            (seg, F.substring(_content(), seg.start + 1, seg.width))
            for seg in _build_segments(width, max_edits)
        ]
        return array(
            *(
                xxhash64("scope", lit(seg.segment), seg.width, substring)
                for seg, substring in parts
            )
        )

    own_width = col("own_width")
    lower_width = col("lower_width")
    keys = concat(
        build_keys(own_width),
        when(lower_width != own_width, build_keys(lower_width)).otherwise(array()),
    )
    keyed = _with_widths(lines, max_edits).select(
        "scope",
        unhex(sha2(concat_ws("\n", "line", "rest"), 256)).substr(1, 16).alias("digest"),
        struct(
            "doc_id", "line_no", when(col("length") >= min_length, keys).alias("keys")
        ).alias("copy"),
    )
    return (
        keyed.groupBy("digest", "scope")
        .agg(F.min("copy").alias("first"))
        .select("scope", "first.*")
    )


def _with_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Add ``cut``, the ``start`` and ``width`` of the substring that produced the key at each row's ``slot``."""
    segments = _build_segments(col("own_width"), max_edits) + _build_segments(
        col("lower_width"), max_edits
    )
    spans = array(
        *(
            struct(seg.start.alias("start"), seg.width.alias("width"))
            for seg in segments
        )
    )
    return members.withColumn("cut", spans[col("slot")])


def _remove_segment(members: DataFrame) -> DataFrame:
    start = col("cut.start")
    width = col("cut.width")
    remainder = concat(left(_content(), start), substr(_content(), start + width + 1))
    return members.select(
        "doc_id", "line_no", "line", col("key").alias("scope"), remainder.alias("rest")
    )


def _compute_signatures(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one column of bits per line: the parities of its hashed bigram counts. An edit flips at most four."""
    rows = ragged.parent_indices(lengths)
    num_bits = 64 * SIGNATURE_WORDS
    bigrams = (code_points[:-1].astype(np.int64) << 32) | code_points[1:]
    bit_indices = rows[1:] * num_bits + (
        ragged.mix64(bigrams) % np.uint64(num_bits)
    ).astype(np.int64)
    parity = (
        np.bincount(
            bit_indices[rows[1:] == rows[:-1]], minlength=len(lengths) * num_bits
        )
        % 2
        == 1
    )
    return np.packbits(parity).view(np.uint64).reshape(-1, SIGNATURE_WORDS).T.copy()


def _generate_candidate_pairs(
    tile_bounds: np.ndarray, lengths: np.ndarray, signatures: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ordered batches of (line, earlier line) pairs within a tile that pass the length and signature filters."""
    tile_starts = np.repeat(tile_bounds[:-1], np.diff(tile_bounds))
    counts = np.arange(len(tile_starts)) - tile_starts
    for start, end in pairwise(ragged.run_bounds(np.cumsum(counts) // PAIRS_PER_PASS)):
        rows, candidates = start + ragged.parent_indices(
            counts[start:end]
        ), ragged.ranges(tile_starts[start:end], counts[start:end])
        length_matches = np.flatnonzero(
            np.abs(lengths[rows] - lengths[candidates]) <= max_edits
        )
        rows, candidates = rows[length_matches], candidates[length_matches]
        hamming_distances = sum(
            np.bitwise_count(word[rows] ^ word[candidates]).astype(np.int16)
            for word in signatures
        )
        yield rows[hamming_distances <= 4 * max_edits], candidates[
            hamming_distances <= 4 * max_edits
        ]


def _verify_candidates(max_edits: int, members: pa.RecordBatch) -> pa.Table:
    """Compare each line with the earlier lines of its tile in order, stopping at the first within ``max_edits``."""
    doc_ids = members["doc_id"].to_numpy()
    line_nos = members["line_no"].to_numpy()
    is_segment = members["slot"].to_numpy() <= max_edits
    lengths = pc.utf8_length(members["line"]).to_numpy()
    code_points = np.frombuffer(
        str(ragged.from_binary(members["line"])[0].data, "utf-8").encode("utf-32-le"),
        np.int32,
    )
    bounds = ragged.sizes_to_bounds(lengths).tolist()

    tile_bounds = ragged.run_bounds(members["tile"])
    matches = []
    for rows, candidates in _generate_candidate_pairs(
        tile_bounds, lengths, _compute_signatures(code_points, lengths), max_edits
    ):
        is_distinct = (doc_ids[candidates] != doc_ids[rows]) | (
            line_nos[candidates] != line_nos[rows]
        )
        should_verify = is_distinct & (is_segment[rows] | is_segment[candidates])
        rows = rows[should_verify]
        candidates = candidates[should_verify]
        for start, end in pairwise(ragged.run_bounds(rows)):
            for pair in zip(rows[start:end], candidates[start:end]):
                distance = bounded_distance(
                    *(code_points[bounds[row] : bounds[row + 1]] for row in pair),
                    max_edits,
                )
                if distance is not None:
                    matches.append((*pair, distance))
                    break

    rows, sources, edits = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "line_no": line_nos[rows],
            "source_doc_id": doc_ids[sources],
            "source_line_no": line_nos[sources],
            "edits": edits,
        }
    )


def _aggregate_line_results(line_results: DataFrame) -> DataFrame:
    """Collect each document's retained line numbers and near-duplicate sources into one struct."""
    lines = (
        line_results.repartition("doc_id")
        .groupBy("doc_id", "line_no")
        .agg(F.min("source").alias("source"))
    )
    is_retained = col("source").isNull()
    retained = collect_list(when(is_retained, col("line_no")))
    matches = array_sort(
        collect_list(when(~is_retained, struct("line_no", "source.*")))
    )
    return lines.groupBy("doc_id").agg(
        struct(retained.alias("kept"), matches.alias("near")).alias("near_matches")
    )


def _rebuild_texts(docs: DataFrame) -> DataFrame:
    """Rebuild each text from its retained lines. Intermediate values reuse output column names to avoid collisions."""
    # Wrap the split in a generator, or a later filter would inline it into the lambdas and re-evaluate it per line.
    docs = docs.withColumn(
        "n_lines", explode(array(split(coalesce("text", lit("")), "\n")))
    )
    lines = docs["n_lines"]
    result = docs["near_matches"]
    line_nos = sequence(lit(0), size(lines) - 1)
    docs = docs.withColumn(
        "n_removed", F.filter(line_nos, lambda i: ~lines[i].rlike(NOT_BLANK))
    )
    blank_line_nos = docs["n_removed"]
    retained = array_sort(array_union(blank_line_nos, coalesce(result.kept, array())))
    retained = when(col("doc_id").isNull(), line_nos).otherwise(
        F.filter(retained, lambda i: i < size(lines))
    )
    text = array_join(transform(retained, lambda i: lines[i]), "\n")
    return docs.withColumns(
        {
            "text": when(col("text").isNotNull(), text),
            "n_lines": (size(lines) - size(blank_line_nos)).cast("long"),
            "n_removed": (size(lines) - size(retained)).cast("long"),
            "near_matches": coalesce(result.near, array()),
        }
    )

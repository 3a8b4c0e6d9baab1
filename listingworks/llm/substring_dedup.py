"""Exact substring deduplication over sliding word windows, based on k-mer counting techniques from genomics.

A window's minimiser is the smallest hash among its short n-grams. Identical windows share a minimiser, and adjacent
windows usually do too. Each run of windows with the same minimiser (a super-k-mer) is shuffled to that minimiser's
bucket as a single string, so a word is shuffled about three times instead of once per window. Duplicates are then found
by sorting each bucket's windows. See Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting", 2015.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from listingworks.llm import ragged
from listingworks.llm.runtime import (
    join_results,
    map_batches,
    map_groups,
    make_arrow_udf,
    save_table,
    sanitised_text,
    expand_struct,
)
from listingworks.llm.words import (
    SAMPLE_FRACTION,
    Words,
    bucket_count,
    find_frequent_ngrams,
    find_word_boundaries,
)

MINIMISER_WORDS = 4
MAX_WINDOWS_PER_RUN = 256
TEXT_BYTES_PER_BUCKET = 2 * 2**20

PACKED_RUNS_SCHEMA = "bucket long, doc_ids array<long>, starts array<int>, windows array<short>, copied array<boolean>, text binary"
SPANS_SCHEMA = "doc_id long, start int, end int"
DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 20, sample_fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that duplicates an earlier window.

    Windows are ordered by document id, then by start position, and are compared byte for byte on the original input.
    Each word is removed together with its trailing whitespace; the rest of ``text`` is unchanged.
    Adds ``n_words``, ``n_removed`` and ``removed_spans``, the removed word index ranges with exclusive ends.

    Null texts, empty texts and texts shorter than a window are unchanged. Long texts are never truncated. Rows with
    a null id are excluded from deduplication. Rows that share an id count as one document: they are not duplicates of
    each other, and the same word indices are removed from each. Empty input produces empty output.
    """
    spans_df = find_repeated_spans(docs_df, window, sample_fraction)
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("removed_spans")
    )
    remove_spans_udf = make_arrow_udf(
        docs_df.sparkSession, _remove_spans, DEDUP_RESULT_SCHEMA
    )
    return expand_struct(
        join_results(docs_df, save_table(doc_spans_df)),
        remove_spans_udf("text", "removed_spans"),
    )


def find_repeated_spans(
    docs_df: DataFrame, window: int = 20, sample_fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return the word spans covered by duplicate windows as ``doc_id``, ``start`` and ``end``. Spans may overlap."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs_df.select("doc_id", sanitised_text().alias("text")).dropna(
        subset="doc_id"
    )
    frequent = find_frequent_ngrams(
        texts, min(MINIMISER_WORDS, window), sample_fraction
    )["gram"]
    pack_runs = partial(
        _pack_runs, window, frequent, bucket_count(texts, TEXT_BYTES_PER_BUCKET)
    )
    return map_groups(
        map_batches(texts, pack_runs, PACKED_RUNS_SCHEMA),
        "bucket",
        partial(_find_repeats_in_buckets, window),
        SPANS_SCHEMA,
    )


def _minimisers(
    words: Words, starts: np.ndarray, window: int, frequent: pa.ChunkedArray
) -> np.ndarray:
    """Return each window's smallest n-gram hash. Frequent n-grams rank last to avoid bucket skew."""
    length = min(MINIMISER_WORDS, window)
    positions = np.arange(words.bounds[-1] - length + 1)
    hashes = words.hashes(positions, positions + length)
    is_frequent = np.asarray(pc.is_in(hashes.view(np.int64), frequent)).astype(
        np.uint64
    )
    rolling_min = (hashes >> np.uint64(1)) | (is_frequent << np.uint64(63))
    width = 1
    while step := min(width, window - length + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return rolling_min[starts]


def _pack_runs(
    window: int, frequent: pa.ChunkedArray, buckets: int, batch: pa.RecordBatch
) -> pa.Table:
    """Split texts into super-k-mers and pack them into one row per bucket.

    A super-k-mer with an earlier occurrence in the batch is a known duplicate. It is flagged as ``copied`` and sent
    to an arbitrary bucket without its text, so a common passage is shuffled to its own bucket only once per batch.
    """
    words = Words.of(batch["text"])
    rows, starts, ends = words.grams(window)
    minimisers = _minimisers(words, starts, window, frequent)
    run_lengths = np.diff(ragged.run_bounds(rows, minimisers))
    bounds = ragged.run_bounds(
        rows,
        minimisers,
        ragged.ranges(np.zeros_like(run_lengths), run_lengths) // MAX_WINDOWS_PER_RUN,
    )
    first, last = bounds[:-1], bounds[1:] - 1
    doc_ids = batch["doc_id"].to_numpy()[rows[first]]
    run_starts = starts[first] - words.bounds[rows[first]]
    run_texts = words.spell(starts[first], ends[last])

    is_duplicate = np.zeros(len(first), bool)
    candidates = ragged.duplicate_indices(minimisers[first])
    is_duplicate[candidates] = _occurs_earlier(
        run_texts.take(candidates), doc_ids[candidates], run_starts[candidates]
    )
    bucket_ids = ragged.mix64(
        np.where(is_duplicate, ragged.mix64(doc_ids + run_starts), minimisers[first])
    ) % np.uint64(buckets)

    order = np.argsort(bucket_ids, kind="stable")
    bucket_bounds = ragged.run_bounds(bucket_ids[order])
    data, offsets = ragged.from_binary(run_texts.take(order[~is_duplicate[order]]))
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_bounds = offsets[ragged.sizes_to_bounds(~is_duplicate[order])[bucket_bounds]]
    columns = {
        "doc_ids": doc_ids,
        "starts": run_starts,
        "windows": np.diff(bounds),
        "copied": is_duplicate,
    }
    return pa.table(
        {
            "bucket": bucket_ids[order[bucket_bounds[:-1]]],
            **{
                name: ragged.as_lists(values[order], bucket_bounds)
                for name, values in columns.items()
            },
            "text": pa.array(
                [compress(data[start:end]) for start, end in pairwise(byte_bounds)],
                pa.binary(),
            ),
        }
    )


def _find_repeats_in_buckets(window: int, packs: pa.RecordBatch) -> pa.Table:
    bucket_ranges = pairwise(ragged.run_bounds(packs["bucket"]))
    return pa.concat_tables(
        _find_repeats_in_bucket(window, packs[start:end])
        for start, end in bucket_ranges
    )


def _find_repeats_in_bucket(window: int, packs: pa.RecordBatch) -> pa.Table:
    """Unpack a bucket's windows and return duplicate spans, sorting by hash and comparing bytes when hashes match."""
    doc_ids, run_starts, counts, is_duplicate_run = (
        ragged.flatten(packs[name])
        for name in ("doc_ids", "starts", "windows", "copied")
    )
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, packs["text"].to_pylist())
    )
    sizes = np.where(is_duplicate_run, 0, counts.astype(np.int64) + window - 1)
    words = Words(np.frombuffer(data, np.uint8), ragged.sizes_to_bounds(sizes))

    runs, starts, ends = words.grams(window)
    candidates = ragged.duplicate_indices(words.hashes(starts, ends))
    runs = runs[candidates]
    starts = starts[candidates]
    positions = run_starts[runs] + starts - words.bounds[runs]
    is_duplicate_window = _occurs_earlier(
        words.spell(starts, starts + window), doc_ids[runs], positions
    )

    runs = runs[is_duplicate_window]
    positions = positions[is_duplicate_window]
    span_bounds = ragged.run_bounds(runs, positions - np.arange(len(positions)))
    return pa.table(
        {
            "doc_id": np.concatenate(
                [doc_ids[runs[span_bounds[:-1]]], doc_ids[is_duplicate_run]]
            ),
            "start": np.concatenate(
                [positions[span_bounds[:-1]], run_starts[is_duplicate_run]]
            ),
            "end": np.concatenate(
                [
                    positions[span_bounds[1:] - 1],
                    run_starts[is_duplicate_run] + counts[is_duplicate_run] - 1,
                ]
            )
            + window,
        }
    )


def _occurs_earlier(
    strings: pa.Array, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that also occur at an earlier (document id, position)."""
    codes = strings.dictionary_encode().indices.to_numpy()
    order = np.lexsort((positions, doc_ids, codes))
    first_occurrence = order[ragged.run_bounds(codes[order])[:-1]][codes]
    return (doc_ids != doc_ids[first_occurrence]) | (
        positions != positions[first_occurrence]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, bounds = ragged.from_binary(texts.fill_null(""))
    _, word_starts = find_word_boundaries(data, bounds)
    first_word_idx = np.searchsorted(word_starts, bounds)
    rows = ragged.parent_indices(ragged.list_sizes(spans))
    starts, ends = (
        np.minimum(first_word_idx[rows] + field.to_numpy(), first_word_idx[rows + 1])
        for field in spans.flatten().flatten()
    )
    removed = np.flatnonzero(ragged.coverage_mask(starts, ends, len(word_starts)))

    rows = np.searchsorted(first_word_idx, removed, "right") - 1
    span_bounds = ragged.run_bounds(rows, removed - np.arange(len(removed)))
    rows, starts, ends = (
        rows[span_bounds[:-1]],
        removed[span_bounds[:-1]],
        removed[span_bounds[1:] - 1] + 1,
    )
    removed_bytes = (
        np.minimum(np.append(word_starts, len(data))[ends], bounds[rows + 1])
        - word_starts[starts]
    )
    row_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    deduplicated_texts = ragged.as_binary(
        np.delete(data, ragged.ranges(word_starts[starts], removed_bytes)),
        bounds - ragged.sizes_to_bounds(removed_bytes)[row_bounds],
    )
    merged_spans = pc.make_struct(
        starts - first_word_idx[rows],
        ends - first_word_idx[rows],
        field_names=["start", "end"],
    )
    return pc.make_struct(
        pc.if_else(texts.is_valid(), deduplicated_texts, None),
        np.diff(first_word_idx),
        np.diff(span_bounds[row_bounds]),
        ragged.as_lists(merged_spans, row_bounds),
        field_names=["text", "n_words", "n_removed", "removed_spans"],
    )

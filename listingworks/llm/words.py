"""Word splitting and n-gram utilities. Words are delimited by ASCII whitespace (space, tab through carriage return)."""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length, regexp_replace, trim

from listingworks.llm.ragged import (
    as_binary,
    sizes_to_bounds,
    from_binary,
    parent_indices,
    range_hashes,
    ranges,
)
from listingworks.llm.runtime import map_batches
from listingworks.parallel import shuffle_partitions

SPACE = ord(" ")
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_COUNT = 4
MAX_FREQUENT_NGRAMS = 2**18


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "))


def find_word_boundaries(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of non-whitespace bytes and the start offset of each word."""
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    after_separator = np.ones(len(data) + 1, bool)
    np.logical_not(in_word, out=after_separator[1:])
    after_separator[bounds] = True
    return in_word, np.flatnonzero(in_word & after_separator[:-1])


@dataclass
class Words:
    """A batch of texts split into words. ``data`` holds space-terminated words; ``bounds`` delimits texts by word index."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        data, bounds = from_binary(texts)
        data = np.insert(data, bounds[1:], SPACE)
        bounds = bounds + np.arange(len(bounds))
        in_word, starts = find_word_boundaries(data, bounds)
        data[~in_word] = SPACE
        return cls(data[in_word | np.roll(in_word, 1)], np.searchsorted(starts, bounds))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The byte offsets that delimit the words in ``data``."""
        return np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return as_binary(self.data, self.offsets).dictionary_encode()

    def texts(self) -> pa.Array:
        """Return each text's space-terminated words as a single binary value."""
        return as_binary(self.data, self.offsets[self.bounds])

    def grams(
        self, length: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's text index, start and end. With ``keep_short``, a shorter non-empty text is one n-gram."""
        word_counts = np.diff(self.bounds)
        ngram_counts = np.maximum(
            word_counts - length + 1, (word_counts > 0) & keep_short
        )
        starts = ranges(self.bounds[:-1], ngram_counts)
        return (
            parent_indices(ngram_counts),
            starts,
            starts + np.repeat(np.minimum(word_counts, length), ngram_counts),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word range, deterministic across processes."""
        vocabulary = self.encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return range_hashes(word_hashes[self.encoded.indices.to_numpy()], starts, ends)

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each word range. Ranges may overlap."""
        data, offsets = from_binary(
            as_binary(self.data, self.offsets).take(ranges(starts, ends - starts))
        )
        return as_binary(data, offsets[sizes_to_bounds(ends - starts)])


def bucket_count(texts_df: DataFrame, text_bytes_per_bucket: int) -> int:
    """Return the number of hash buckets needed to meet the target bucket size and balance the shuffle partitions."""
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        text_bytes // text_bytes_per_bucket + 1,
        4 * shuffle_partitions(texts_df.sparkSession),
    )


def find_frequent_ngrams(
    texts_df: DataFrame, length: int, sample_fraction: float, lower: bool = False
) -> pa.Table:
    """Return up to ``MAX_FREQUENT_NGRAMS`` n-grams that would cause bucket skew, in ascending order of frequency.

    ``gram`` is the n-gram hash and ``holder`` is the lowest id of a sampled document containing it. The list is sampled,
    so it may guide partitioning but must never affect results. ``lower`` lowercases ASCII letters first.
    """
    sample_df = texts_df.sample(sample_fraction, seed=0)
    ngrams_df = map_batches(
        sample_df, partial(_extract_ngrams, length, lower), "gram long, doc_id long"
    )
    counts_df = ngrams_df.groupBy("gram").agg(
        count("*").alias("count"), F.min("doc_id").alias("holder")
    )
    frequent_df = (
        counts_df.filter(col("count") >= MIN_SAMPLED_COUNT)
        .orderBy(desc("count"), "gram")
        .limit(MAX_FREQUENT_NGRAMS)
    )
    return (
        frequent_df.toArrow()
        .sort_by([("count", "ascending"), ("holder", "ascending")])
        .select(["gram", "holder"])
    )


def _extract_ngrams(length: int, lower: bool, batch: pa.RecordBatch) -> pa.Table:
    words = Words.of(pc.ascii_lower(batch["text"]) if lower else batch["text"])
    rows, starts, ends = words.grams(length, keep_short=True)
    return pa.table(
        {
            "gram": words.hashes(starts, ends).view(np.int64),
            "doc_id": batch["doc_id"].take(rows),
        }
    )

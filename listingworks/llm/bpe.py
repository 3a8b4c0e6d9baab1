"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

Spark counts words across the corpus. The most frequent are compiled, with their token ids, into a transducer that
every executor memory-maps. Other words fall back to pairwise BPE merges, so the lexicon only affects performance: the
ids always match the output of the ``tokenizers`` library without special tokens added.
"""

from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from listingworks.llm import ragged
from listingworks.llm.bpe_vocabulary import BpeVocabulary
from listingworks.llm.lexicon import Lexicon
from listingworks.llm.runtime import (
    map_batches,
    make_arrow_udf,
    share_file,
    sanitised_text,
)
from listingworks.llm.tokenizing import share_tokenizer

MAX_LEXICON_WORD_BYTES = 64


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder that holds the ``SparkFiles`` names of a tokenizer file and its lexicon.

    Encoding and decoding work row by row without truncation, so duplicate rows produce duplicate results, no document
    id is required, and empty input produces empty output.
    """

    tokenizer_name: str
    lexicon_name: str

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        lexicon_words: int = 2**16,
    ) -> "BpeCodec":
        """Build a codec whose lexicon holds the added tokens and the corpus's top ``lexicon_words`` repeated words."""
        tokenizer_name = share_tokenizer(docs.sparkSession, tokenizer_path)
        vocabulary = _load_vocabulary(tokenizer_name)
        texts_df = docs.select(sanitised_text().alias("text"))
        batch_counts_df = map_batches(
            texts_df, partial(_count_words, tokenizer_name), "word binary, count long"
        )
        repeated_words_df = (
            batch_counts_df.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > 1)
        )
        top_words = (
            repeated_words_df.orderBy(desc("count"), "word")
            .limit(lexicon_words)
            .toArrow()["word"]
            .combine_chunks()
        )
        entries = (
            dict(zip(top_words.to_pylist(), vocabulary.merge(top_words).to_pylist()))
            | vocabulary.added_tokens
        )
        lexicon = Lexicon.compile(entries.items())
        return cls(
            tokenizer_name,
            share_file(docs.sparkSession, lexicon.to_bytes(), ".lexicon"),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of ``text``. Null or empty text produces no tokens."""
        encode_udf = make_arrow_udf(docs.sparkSession, self._encode_batch, "array<int>")
        return docs.withColumn("ids", encode_udf(sanitised_text()))

    def decode(self, docs: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column, including special tokens. A null array produces an empty string."""
        decode_udf = make_arrow_udf(docs.sparkSession, self._decode_batch, "string")
        return docs.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))

    def _encode_batch(self, texts: pa.Array) -> pa.ListArray:
        vocabulary = _load_vocabulary(self.tokenizer_name)
        words, doc_offsets = vocabulary.split(texts)
        words = words.dictionary_encode()
        lexicon_ids = Lexicon.open(SparkFiles.get(self.lexicon_name)).look_up(
            words.dictionary
        )
        miss_indices = np.flatnonzero(ragged.list_sizes(lexicon_ids) == 0)
        take_indices = np.arange(len(lexicon_ids))
        take_indices[miss_indices] = len(lexicon_ids) + np.arange(len(miss_indices))
        fallback_ids = vocabulary.merge(words.dictionary.take(miss_indices))
        ids = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
            take_indices[words.indices.to_numpy()]
        )
        return ragged.as_lists(ids.flatten(), ids.offsets.to_numpy()[doc_offsets])

    def _decode_batch(self, ids: pa.ListArray) -> pa.Array:
        return _load_vocabulary(self.tokenizer_name).decode(ids)


@lru_cache(maxsize=1)
def _load_vocabulary(tokenizer_name: str) -> BpeVocabulary:
    return BpeVocabulary(Path(SparkFiles.get(tokenizer_name)).read_text("utf-8"))


def _count_words(tokenizer_name: str, batch: pa.RecordBatch) -> pa.Table:
    words, _ = _load_vocabulary(tokenizer_name).split(batch["text"])
    counts = pa.table(words.value_counts().flatten(), ["word", "count"])
    return counts.filter(
        pc.less_equal(pc.binary_length(counts["word"]), MAX_LEXICON_WORD_BYTES)
    )

"""Tokenise text with the ``tokenizers`` library, caching token ids per word to avoid re-encoding."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from listingworks.llm import ragged
from listingworks.llm.runtime import share_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 32 * 2**20
WORDS_PER_STRING = 64
STRINGS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def share_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Distribute a tokenizer file to the executors. Defaults to the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return share_file(spark, tokenizer_file.read_bytes(), ".json")


def encode_texts(tokenizer_name: str, end_id: int, texts: pa.Array) -> pa.ListArray:
    """Encode each text with a shared tokenizer and append ``end_id``. Runs inside a Spark task."""
    ids, bounds = _load_encoder(tokenizer_name).encode(texts)
    return ragged.as_lists(
        np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
    )


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a tokenizer applies only standard byte-level pre-tokenisation and per-word BPE merges."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_name: str) -> "RememberingEncoder":
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return RememberingEncoder(Path(SparkFiles.get(tokenizer_name)).read_text("utf-8"))


class RememberingEncoder:
    """A caching encoder that produces the same ids as tokenising full texts, several times faster.

    Plain byte-level BPE starts a new pre-token at a space before a visible character and after each run of letters.
    Texts are split at these boundaries, unless that could split an added token, and each word's ids are cached
    across batches. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, config_json: str, max_remembered_bytes: int = MAX_CACHE_BYTES):
        config = json.loads(config_json)
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_words = is_plain_byte_bpe(config)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.may_cut_at = ~np.isin(
            np.arange(256), list(b"".join(added_tokens.values()))
        )
        self.opens_word = (np.arange(256) > ord(" ")) & self.may_cut_at[ord(" ")]
        self.opens_word[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *(content[0] for content in added_tokens.values()),
            ]
        ] = False
        id_to_token = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        } | added_tokens
        self.token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self.token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
        self.max_remembered_bytes = max_remembered_bytes
        self.words = pa.array([], pa.large_binary())
        self.word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if not self.cuts_words:
            return self._ask_library(texts)
        data, bounds = ragged.from_binary(texts)
        word_bounds = self._word_bounds(data, bounds)
        words = ragged.as_binary(data, word_bounds).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ragged.flatten(ids),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def _word_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return word boundary offsets. Trailing punctuation is split off to avoid re-encoding a word for each variant."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        spaces = np.flatnonzero(is_space[:-1])
        is_boundary[spaces] = self.opens_word[data[spaces + 1]]
        is_boundary[np.maximum(bounds - 1, 0)] = False
        non_letters = np.flatnonzero((data < ord("A")) & ~is_space)
        is_boundary[non_letters] = (
            IS_LETTER[data[non_letters - 1]] & self.may_cut_at[data[non_letters]]
        )
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up ids for distinct words, encoding cache misses. If the cache is full, evict words not in this batch."""
        batch_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.word_ids = pa.concat_arrays(
            [self.word_ids, self._encode_words(uncached_words)]
        )
        ids = self.word_ids.take(cache_indices)
        if self.words.nbytes + self.word_ids.nbytes > self.max_remembered_bytes:
            self.words, self.word_ids = words, ids
        return ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words where the pre-tokenizer will split them again, encode, and regroup the ids by byte length."""
        data, bounds = ragged.from_binary(words)
        padded = np.append(data, [0, 0])
        can_concat = (
            (padded[bounds] == ord(" "))
            & self.opens_word[padded[bounds + 1]]
            & (np.diff(bounds, append=0) > 1)
        )
        can_concat[::WORDS_PER_STRING] = False
        ids, _ = self._ask_library(ragged.as_binary(data, bounds[~can_concat]))
        return ragged.as_lists(
            ids, np.searchsorted(ragged.sizes_to_bounds(self.token_bytes[ids]), bounds)
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL]
            ids += [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), np.int32), ragged.sizes_to_bounds(
            np.fromiter(map(len, ids), np.int64)
        )

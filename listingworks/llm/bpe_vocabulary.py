"""Vectorised byte-level BPE encoding and decoding for batches of texts, based on a tokenizer file."""

import json
import re
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from listingworks.llm import ragged
from listingworks.llm.tokenizing import is_plain_byte_bpe

UNKNOWN, LETTER, NUMBER, SYMBOL, BLANK = range(5)
EXAMPLES = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NO_MERGE = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points in tokenizer files (U+0100 onwards) back to space and non-printable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


class BpeVocabulary:
    """Splits texts into words, encodes words as token ids with BPE merges, and decodes ids back to text."""

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        if not is_plain_byte_bpe(definition):
            raise ValueError(
                "Only a byte-level BPE without normaliser, prefix space or dropout is supported."
            )
        vocab = definition["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(alphabet).encode("latin-1")
            for token, token_id in vocab.items()
        }
        byte_to_id = {
            token[0]: token_id
            for token_id, token in id_to_bytes.items()
            if len(token) == 1
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_ids.items()
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size + 1)], pa.large_binary()
        )
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self.added_tokens = {
            content.encode(): [token_id] for content, token_id in added_ids.items()
        }
        self.added_pattern = re.compile(
            "|".join(map(re.escape, sorted(added_ids, key=len, reverse=True))) or "(?!)"
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        ]
        pair_keys = np.array(
            [vocab[left] * self.size + vocab[right] for left, right in merges], np.int64
        )
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self.pairs = np.sort(pair_keys)
        self.pair_ranks = np.append(np.argsort(pair_keys), NO_MERGE).astype(np.int32)
        self.classes = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and each text's offsets into it.

        A word is an added token, a contraction, a run of whitespace, or a run of letters, numbers or symbols
        with an optional leading space.
        """
        data, bounds = ragged.from_binary(texts)
        joined = str(data.data, "utf-8")
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        char_bounds = np.searchsorted(byte_offsets, bounds)
        added_spans = [
            m.span()
            for span in pairwise(char_bounds)
            for m in self.added_pattern.finditer(joined, *span)
        ]
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[char_bounds] = hard_boundaries[
            np.array(added_spans, np.int64)
        ] = True

        is_word_start = _word_starts(
            code_points, self._classify(code_points), hard_boundaries
        )
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        word_bounds = byte_offsets[is_word_start]
        return ragged.as_binary(data, word_bounds), np.searchsorted(word_bounds, bounds)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters with ``tokenizers``, whose Unicode tables differ from Python's, and cache the results."""
        classes = self.classes[code_points]
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == UNKNOWN]):
            matches = (
                kind
                for kind, example in EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self.classes[code_point] = next(matches, BLANK)
        return self.classes[code_points]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids. Each pass merges every word's lowest-ranked pair, left to right."""
        data, bounds = ragged.from_binary(words)
        result = np.full(len(data), -1, np.int32)
        ids = self.byte_ids[data]
        positions = np.arange(len(data))
        sizes = np.diff(bounds)
        ranks = np.empty(len(ids), np.int32)
        changed = positions
        while len(ids):
            word_bounds = ragged.sizes_to_bounds(sizes)
            pair_keys = ids[changed].astype(np.int64) * self.size + ids.take(
                changed + 1, mode="clip"
            )
            ranks[changed] = self.pair_ranks[ragged.find_sorted(self.pairs, pair_keys)]
            ranks[word_bounds[1:] - 1] = NO_MERGE
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_bounds[:-1]), sizes)
            is_active = min_ranks != NO_MERGE
            result[positions[~is_active]] = ids[~is_active]

            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            run_lengths = np.diff(
                ragged.run_bounds(merge_indices - np.arange(len(merge_indices)))
            )
            merge_indices = merge_indices[
                ragged.ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
            ids[merge_indices] = self.merged_ids[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            is_active[merge_indices + 1] = False
            sizes = np.add.reduceat(is_active, word_bounds[:-1], dtype=np.int64)
            ids = ids[is_active]
            positions = positions[is_active]
            ranks = ranks[is_active]
            sizes = sizes[sizes > 0]
            changed = np.flatnonzero(ranks < 0)
        return ragged.as_lists(
            result[result >= 0], ragged.sizes_to_bounds(result >= 0)[bounds]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        data, offsets = ragged.from_binary(
            self.spellings.take(np.minimum(flat_ids, self.size))
        )
        spans = pairwise(offsets[ragged.sizes_to_bounds(ragged.list_sizes(ids))])
        return pa.array(
            [str(data[start:end].data, "utf-8", "replace") for start, end in spans],
            pa.string(),
        )


def _word_starts(
    code_points: np.ndarray, classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts. ``hard_boundaries`` always start a word, and no rule matches across them."""
    is_blank = classes == BLANK
    after_space = code_points[:-1] == ord(" ")
    is_word_start = hard_boundaries.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & ~after_space
    is_word_start[:-2] |= is_blank[:-1] & ~is_blank[1:] & ~hard_boundaries[1:-1]
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )
    return is_word_start

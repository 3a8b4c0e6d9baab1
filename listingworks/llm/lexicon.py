"""A minimal acyclic finite-state transducer from words to token ids, stored as flat, memory-mapped arrays.

Words with a common prefix share prefix states, and words with the same remaining bytes and remaining ids share
suffix states. Each id is emitted on the earliest arc that determines it, which makes the automaton minimal
(Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from listingworks.llm import ragged

END_OF_WORD = 256
LABELS = END_OF_WORD + 1
CELL = np.dtype("<i8")


class Lexicon(NamedTuple):
    """Arcs sorted by ``state * LABELS + label``. The start state comes last, and words end with ``END_OF_WORD``."""

    arc_keys: np.ndarray
    targets: np.ndarray
    output_bounds: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, list[int]]]) -> "Lexicon":
        """Build the transducer in a single pass over the sorted entries. Words must be distinct."""
        states = {(): 0}
        pending_arcs, prev_word = [[]], b""

        def freeze_suffix(depth: int) -> None:
            """Freeze the states of ``prev_word`` beyond ``depth``, reusing equivalent states where they exist."""
            while len(pending_arcs) > depth + 1:
                arcs = pending_arcs.pop()
                common_ids = commonprefix([ids for _, ids, _ in arcs])
                state = tuple(
                    (label, ids[len(common_ids) :], target)
                    for label, ids, target in arcs
                )
                pending_arcs[-1].append(
                    (
                        prev_word[len(pending_arcs) - 1],
                        common_ids,
                        states.setdefault(state, len(states)),
                    )
                )

        for word, ids in sorted(entries):
            prefix_length = len(commonprefix([prev_word, word]))
            freeze_suffix(prefix_length)
            pending_arcs += [[] for _ in word[prefix_length:]]
            pending_arcs[-1].append((END_OF_WORD, tuple(ids), 0))
            prev_word = word
        freeze_suffix(0)

        indexed_states = enumerate([*states, pending_arcs[0]])
        arcs = sorted(
            (i * LABELS + label, target, ids)
            for i, state in indexed_states
            for label, ids, target in state
        )
        return cls(
            np.array([key for key, _, _ in arcs], CELL),
            np.array([target for _, target, _ in arcs], CELL),
            ragged.sizes_to_bounds(np.array([len(ids) for _, _, ids in arcs], CELL)),
            np.array([token_id for _, _, ids in arcs for token_id in ids], CELL),
        )

    def to_bytes(self) -> bytes:
        """Serialise the lexicon as the arc count followed by the four arrays."""
        return np.concatenate([[len(self.arc_keys)], *self]).astype(CELL).tobytes()

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a lexicon file so that all workers on a machine share its pages."""
        data = np.memmap(path, CELL, "r")
        num_arcs = int(data[0])
        return cls(*np.split(data[1:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]))

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or an empty list for unknown words. Traversal is vectorised across words."""
        data, bounds = ragged.from_binary(words)
        labels = np.insert(data.astype(np.int16), bounds[1:], END_OF_WORD)
        bounds = bounds + np.arange(len(bounds))
        visited_arcs = np.full(len(labels), -1)
        cursors = bounds[:-1]
        states = np.full(
            len(cursors), self.arc_keys[-1] // LABELS if len(self.arc_keys) else 0
        )
        while len(cursors):
            arcs = visited_arcs[cursors] = ragged.find_sorted(
                self.arc_keys, states * LABELS + labels[cursors]
            )
            is_active = (arcs >= 0) & (labels[cursors] != END_OF_WORD)
            cursors = cursors[is_active] + 1
            states = self.targets[arcs[is_active]]

        path_lengths = np.where(visited_arcs[bounds[1:] - 1] >= 0, np.diff(bounds), 0)
        path_arcs = visited_arcs[ragged.ranges(bounds[:-1], path_lengths)]
        sizes = self.output_bounds[path_arcs + 1] - self.output_bounds[path_arcs]
        ids = np.asarray(
            self.outputs[ragged.ranges(self.output_bounds[path_arcs], sizes)], np.int32
        )
        return ragged.as_lists(
            ids, ragged.sizes_to_bounds(sizes)[ragged.sizes_to_bounds(path_lengths)]
        )

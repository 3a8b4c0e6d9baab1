"""Levenshtein distance up to a small limit, on arrays of code points."""

import numpy as np


def bounded_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_distance``.

    Only the ``2 * max_distance + 1`` central diagonals can affect the result. Each column of this band is stored as
    two bit vectors of positive and negative deltas, shifted down one row per column (Hyyrö, "A Bit-Vector Algorithm
    for Computing Levenshtein and Damerau Edit Distances", 2003). The band must fit in 63 bits.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return None
    longer, shorter = _trim_common_affixes(longer, shorter)

    band_mask = (2 << 2 * max_distance) - 1
    final_diagonal_bit = 1 << (max_distance + distance)
    vert_neg = (1 << max_distance) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _match_masks(longer, shorter, max_distance):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal_bit:
            distance += 1
            if distance > max_distance:
                return None
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance


def _trim_common_affixes(
    longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        prefix_length = mismatches[0] if len(mismatches) else len(shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    return longer, shorter


def _match_masks(
    longer: np.ndarray, shorter: np.ndarray, max_distance: int
) -> list[int]:
    """Return one bitmask per element of ``shorter``, marking the rows of its band where ``longer`` matches it."""
    padded = np.full(len(longer) + 2 * max_distance, -1)
    padded[max_distance : max_distance + len(longer)] = longer
    rows = np.arange(2 * max_distance + 1)
    return (
        (padded[np.arange(len(shorter))[:, None] + rows] == shorter[:, None])
        @ (1 << rows)
    ).tolist()

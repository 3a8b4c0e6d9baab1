"""Compute one tile of the product of an incidence matrix and its transpose."""

import numpy as np

from listingworks.llm import ragged

PANEL_COLUMNS = 2048


def overlap_counts(
    rows: np.ndarray, columns: np.ndarray, probe_mask: np.ndarray
) -> np.ndarray:
    """Count the columns that each row selected by ``probe_mask`` shares with every row.

    The binary matrix is given in coordinate (COO) format, with duplicates allowed. Columns that cannot contribute to
    an overlap are pruned. The rest are multiplied one narrow panel at a time, and the counts are accumulated.
    """
    order = np.argsort(columns)
    rows = rows[order]
    bounds = ragged.run_bounds(columns[order])
    sizes = np.diff(bounds)
    can_overlap = (sizes > 1) & np.logical_or.reduceat(probe_mask[rows], bounds[:-1])
    rows = rows[np.repeat(can_overlap, sizes)]
    sizes = sizes[can_overlap]

    bounds = ragged.sizes_to_bounds(sizes)
    counts = np.zeros((probe_mask.sum(), len(probe_mask)), np.int64)
    for start in range(0, len(sizes), PANEL_COLUMNS):
        column_sizes = sizes[start : start + PANEL_COLUMNS]
        panel = np.zeros((len(probe_mask), len(column_sizes)), np.float32)
        panel[
            rows[bounds[start] : bounds[start + len(column_sizes)]],
            ragged.parent_indices(column_sizes),
        ] = 1
        counts += (panel[probe_mask] @ panel.T).astype(np.int64)
    return counts


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node in each node's connected component, for a small graph with ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots

import zlib
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from listingworks.llm import queries
from listingworks.llm.bin_completion import (
    best_fit,
    count_bins,
    completions,
    bin_count_lower_bound,
    pack,
)
from listingworks.llm.packing import assemble_sequences, pack_documents
from tests.llm import brute_force
from tests.llm.corpora import documents, sort_rows, library_ids, collect_sorted_tuples
from tests.support import collect_rows


def assert_valid_packing(plan, sizes, capacity):
    assert sorted(
        size for pattern, count in plan for size in pattern * count
    ) == sorted(sizes)
    assert all(sum(pattern) <= capacity for pattern, _ in plan)


def expected_pieces(rows, capacity, eos_id):
    for doc_id, text in rows:
        ids = [*library_ids(text), eos_id]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end]


def validate_and_count_sequences(pieces, capacity):
    """Assert that no sequence has gaps or exceeds ``capacity``, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(sizes=st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=10))
def test_pack_finds_optimal_bin_count(sizes):
    plan, is_optimal = pack(Counter(sizes), 30, max_steps=10**7)
    assert_valid_packing(plan, sizes, 30)
    assert is_optimal and bin_count_lower_bound(Counter(sizes), 30) <= count_bins(
        plan
    ) == brute_force.optimal_bin_count(sizes, 30)


@settings(max_examples=300, deadline=None)
@given(items=st.lists(st.integers(1, 20), max_size=8), room=st.integers(20, 30))
def test_completions_returns_exactly_the_undominated_patterns(items, room):
    def get_subsets(values):
        return {
            subset
            for size in range(len(values) + 1)
            for subset in combinations(sorted(values, reverse=True), size)
        }

    def is_dominated(pattern):
        remaining = Counter(items) - Counter(pattern)
        slack = room - sum(pattern)
        return any(
            0 <= item - sum(subset) <= slack
            for item in remaining
            for subset in get_subsets(pattern) - {(item,)}
        )

    sizes = sorted(set(items))
    actual = [
        pattern
        for _, pattern in completions(sizes, list(map(items.count, sizes)), room)
        if pattern is not None
    ]
    expected = [
        pattern
        for pattern in get_subsets(items)
        if sum(pattern) <= room and not is_dominated(pattern)
    ]
    assert actual == sorted(
        expected, key=lambda pattern: (sum(pattern), pattern), reverse=True
    )


def test_pack_beats_best_fit_and_falls_back_at_step_limit():
    counts = Counter({51: 600, 27: 600, 26: 600, 23: 1200})
    assert count_bins(pack(counts, 100, max_steps=1000).plan) == 900
    plan, is_optimal = pack(counts, 100, max_steps=0)
    assert_valid_packing(plan, counts.elements(), 100)
    assert count_bins(plan) == 1100 and not is_optimal


def test_handles_edge_cases_and_empty_input(spark, rows):
    pieces_df = pack_documents(
        documents(spark, rows), capacity=50, end_id=9, group_size=10
    )
    assert collect_sorted_tuples(
        pieces_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected_pieces(rows, 50, 9))
    piece_rows = collect_rows(pieces_df)
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(pieces_df))
    }
    assert validate_and_count_sequences(piece_rows, 50) == len(sequences)
    for piece in piece_rows:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][piece["offset"] :][: piece["length"]] == piece["ids"]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_packed_pieces_query_matches_reference(spark, small_dir, sample_rows):
    pieces = collect_rows(queries.packed_pieces(spark, small_dir))
    reference_pieces = expected_pieces(sample_rows, 1024, 2)
    expected = [
        (*metadata, zlib.crc32(brute_force.pack_ids(ids)))
        for *metadata, ids in reference_pieces
    ]
    assert sort_rows(tuple(piece.values())[:5] for piece in pieces) == sort_rows(
        expected
    )
    assert validate_and_count_sequences(pieces, 1024) <= count_bins(
        best_fit(Counter(piece["length"] for piece in pieces), 1024)
    )

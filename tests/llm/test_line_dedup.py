import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingworks.llm import queries
from listingworks.llm.edit_distance import bounded_distance
from listingworks.llm.line_dedup import remove_repeated_lines
from tests.llm.brute_force import edit_distance, find_duplicate_lines, split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    apply_random_edits,
    generate_text,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_lines", "n_removed", "text", "near_matches")
SHORT_LINES = st.lists(st.integers(0, 2), max_size=11)


def collect_result_rows(result_df):
    return sort_rows(
        (*row, [tuple(match.values()) for match in near_matches])
        for *row, near_matches in collect_sorted_tuples(result_df, *RESULT_COLUMNS)
    )


def expected_rows(rows, max_edits=3, min_length=30):
    duplicates_by_id = find_duplicate_lines(rows, max_edits, min_length)
    expected = []
    for doc_id, text in rows:
        lines, (removed, near_matches) = (text or "").split("\n"), duplicates_by_id[
            doc_id
        ]
        deduplicated_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected.append(
            (
                doc_id,
                sum(bool(split_words(line)) for line in lines),
                len(removed),
                deduplicated_text,
                near_matches,
            )
        )
    return sort_rows(expected)


@settings(max_examples=1500, deadline=None)
@given(one=SHORT_LINES, other=SHORT_LINES, limit=st.integers(0, 8))
def test_bounded_distance_is_exact_within_limit(one, other, limit):
    distance = edit_distance(one, other)
    actual = bounded_distance(np.array(one, int), np.array(other, int), limit)
    assert actual == (distance if distance <= limit else None)


@pytest.mark.parametrize("count", [0, None], ids=["empty", "odd"])
def test_handles_edge_cases_and_empty_input(spark, count):
    line = "A line that is long enough to match loosely"
    short_texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100]
    rows = [
        *enumerate(short_texts * 2),
        (-5, f"{line}\n\n{line}!\n \n{line}"),
        (99, f"x\n{line}??\n"),
        (None, line),
    ]
    rows = [*rows, rows[-3], (None, None)][:count]
    assert collect_result_rows(
        remove_repeated_lines(documents(spark, rows))
    ) == expected_rows(rows)


def test_compares_long_lines_and_documents_without_truncation(spark):
    rng = random.Random(3)
    line = generate_text(rng, 40_000)
    long_doc = "\n".join(generate_text(rng, 9) for _ in range(20_000))
    rows = [
        (1, line),
        (2, f"é{line[:90_000]}{line[90_001:]}é"),
        (3, f"ññ{line}ññ"),
        (4, long_doc),
        (5, f"new\n{long_doc}."),
    ]
    counts = collect_sorted_tuples(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "n_lines", "n_removed"
    )
    assert counts == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 0),
        (4, 20_000, 0),
        (5, 20_001, 20_000),
    ]


@pytest.mark.parametrize(
    ("max_edits", "min_length", "bucket_limit"), [(1, 0, 8), (2, 5, 2000), (3, 10, 14)]
)
def test_finds_all_near_duplicate_lines_across_bucket_limits(
    spark, max_edits, min_length, bucket_limit
):
    rng = random.Random(max_edits)
    alphabet = "abcdeé👧"
    originals = [
        rng.choices(alphabet, k=length) for length in (2, 7, 12, 23, 31, 33, 47, 49)
    ]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(6), alphabet)
        )
        for _ in range(400)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    result_df = remove_repeated_lines(
        documents(spark, rows), max_edits, min_length, bucket_limit
    )
    assert collect_result_rows(result_df) == expected_rows(rows, max_edits, min_length)


def test_repeated_lines_query_matches_brute_force(spark, small_dir, sample_rows):
    assert collect_result_rows(
        queries.repeated_lines(spark, small_dir)
    ) == expected_rows(sample_rows)

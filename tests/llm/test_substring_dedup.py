import random

import pyarrow as pa
import pytest

from listingworks.llm import queries, ragged, substring_dedup
from listingworks.llm.substring_dedup import remove_repeated_passages
from listingworks.llm.words import find_frequent_ngrams
from tests.llm.brute_force import find_duplicate_word_indices, sha256, split_words
from tests.llm.corpora import documents, sort_rows, generate_text, collect_sorted_tuples
from tests.support import inject_first_attempt_failure, collect_rows


def assert_matches_brute_force(result_df, rows, window):
    removed_by_doc = find_duplicate_word_indices(rows, window)
    texts = {(doc_id, len(split_words(text))): text for doc_id, text in rows}
    actual = collect_rows(result_df)
    assert sort_rows(row["doc_id"] for row in actual) == sort_rows(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text, removed_indices = (
            texts[row["doc_id"], row["n_words"]],
            removed_by_doc[row["doc_id"]],
        )
        assert [
            index
            for span in row["removed_spans"]
            for index in range(span["start"], span["end"])
        ] == sorted(removed_indices)
        assert split_words(row["text"]) == [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]
        assert row["n_removed"] == len(removed_indices)
        assert removed_indices or row["text"] == text


def test_edge_case_rows_and_empty_tables(spark, rows):
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows)), rows, 20
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "sample_share"),
    [(1, 900, 0.01), (6, 4, 1.0), (13, 2, 0.3)],
)
def test_dense_duplicates_match_brute_force_across_sample_fractions(
    spark, window, vocabulary, sample_share
):
    rng = random.Random(window)
    rows = [
        (rng.getrandbits(40), generate_text(rng, rng.randrange(90), vocabulary))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), window, sample_share),
        rows,
        window,
    )


def test_preserves_remaining_whitespace_with_task_retries(spark):
    docs_df = inject_first_attempt_failure(
        documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\n")]).select(
            "doc_id", "text"
        )
    )
    assert collect_sorted_tuples(
        remove_repeated_passages(docs_df, 3), "doc_id", "text"
    ) == [(1, "a b c"), (2, " x\n\ny\n")]


def test_frequent_phrase_does_not_cause_bucket_skew(spark):
    rng = random.Random(2)
    phrase = generate_text(rng, 12)
    rows = [
        (doc_id, f"{generate_text(rng, 15)} {phrase} {generate_text(rng, 15)}")
        for doc_id in range(2000)
    ]
    docs_df = documents(spark, rows).select("doc_id", "text")
    batch = pa.concat_batches(docs_df.toArrow().to_batches())
    packed_runs = substring_dedup._pack_runs(
        20, find_frequent_ngrams(docs_df, 4, 0.01)["gram"], 50, batch
    )
    bucket_sizes = ragged.list_sizes(packed_runs["doc_ids"])
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_repeated_passages_query_matches_reference(spark, small_dir, sample_rows):
    removed_by_doc = find_duplicate_word_indices(sample_rows, 20)
    expected = []
    for doc_id, text in sample_rows:
        retained_words = [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_by_doc[doc_id]
        ]
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(removed_by_doc[doc_id]),
                sha256(" ".join(retained_words)),
            )
        )
    result_df = queries.repeated_passages(spark, small_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_removed", "kept_sha256"
    ) == sort_rows(expected)

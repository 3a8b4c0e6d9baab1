import random
from itertools import pairwise

import pytest

from listingworks.llm.components import connected_components
from listingworks.llm.jaccard_join import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    sort_rows,
    apply_random_edits,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import inject_first_attempt_failure


def test_handles_edge_cases_and_empty_input(spark, rows):
    result_df = near_duplicate_groups(documents(spark, rows))
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        brute_force.find_near_duplicate_groups(rows)
    )


def test_threshold_is_inclusive_and_grouping_is_transitive_with_task_retries(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [
        (doc_id, " ".join(words[: num_shingles + 4]))
        for doc_id, num_shingles in enumerate([16, 9, 12, 22, 30])
    ]
    result_df = near_duplicate_groups(
        inject_first_attempt_failure(documents(spark, rows).select("doc_id", "text"))
    )
    assert collect_sorted_tuples(result_df, "*") == [
        (0, 16, 0),
        (1, 9, 0),
        (2, 12, 0),
        (3, 22, 3),
        (4, 30, 4),
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "block_rows", "sample_share"),
    [(5, "0.75", 16, 0.2), (2, "0.8", 5, 1.0), (1, "0.9", 256, 0.0)],
)
def test_groups_match_brute_force_across_block_sizes(
    spark, length, threshold, block_rows, sample_share
):
    rng = random.Random(length)
    originals = [generate_text(rng, size).split() for size in (4, 30, 50, 50, 80)]
    texts = [
        " ".join(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(2, 8), "xyz")
        )
        for _ in range(500)
    ]
    rows = [(rng.getrandbits(50) - 2**49, text) for text in texts]
    result_df = near_duplicate_groups(
        documents(spark, rows), length, float(threshold), block_rows, sample_share
    )
    expected = brute_force.find_near_duplicate_groups(rows, length, threshold)
    assert 5 < len({component for _, _, component in expected}) < 450
    assert collect_sorted_tuples(result_df, "*") == sort_rows(expected)


def test_connected_components_handles_chains_stars_and_loops(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    roots = brute_force.lowest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "doc_id long, other long")
    )
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )

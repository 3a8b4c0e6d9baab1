import random

import pytest
from pyspark.sql.functions import col, lit

from listingworks.llm.impact_search import ImpactIndex, quantise
from tests.llm.corpora import sort_rows, collect_sorted_tuples
from tests.support import collect_rows


def create_vector_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return vectors_df.withColumns(
        dict.fromkeys(["shard", "block", "score", "rank", "query_id"], lit("extra"))
    )


def brute_force_top_k(rows, k):
    valid_vectors = dict(
        sorted(row for row in rows if None not in row and None not in row[1])
    )
    for query_id, query in valid_vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in valid_vectors.items()
        }
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), candidate_id)
            for candidate_id, score in scores.items()
            if candidate_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def assert_matches_brute_force(spark, rows, k, shard_rows):
    vectors_df = create_vector_df(spark, rows)
    result_df = ImpactIndex.build(vectors_df, shard_rows).search(
        vectors_df, k, block_rows=300
    )
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        brute_force_top_k(rows, k)
    )


@pytest.mark.parametrize(
    ("spread", "shard_rows"), [(1, 1000), (40, 200), (10**6, 1000)]
)
def test_search_handles_ties_and_coarse_impacts(spark, spread, shard_rows):
    rng = random.Random(spread)
    rows = [
        (vec_id, [round(rng.gauss(0, spread)) for _ in range(6)])
        for vec_id in range(500)
    ]
    assert_matches_brute_force(
        spark, rows + [(-n, rows[0][1]) for n in range(1, 200)], 5, shard_rows
    )


@pytest.mark.parametrize(
    ("count", "k", "shard_rows"), [(0, 3, 9), (1, 3, 9), (None, 20, 2), (None, 1, 99)]
)
def test_handles_edge_cases_and_empty_input(spark, count, k, shard_rows):
    vectors = [
        [],
        [0, 0],
        [1],
        [1, -2, 3],
        None,
        [1, None],
        [2**62, 2**62],
        [2**61, 2**62],
        [-(2**62), 5],
        [7] * 3000,
    ]
    rows = [*enumerate(vectors), (None, [1, 1]), (3, [1, -2, 3]), (2, [-4])]
    assert_matches_brute_force(spark, rows[:count], k, shard_rows)


def test_segments_store_nonzero_components_by_descending_impact(spark):
    rows = [(1, [5, 0, -9]), (2, [5, 1, 9])]
    (shard,) = collect_rows(ImpactIndex.build(create_vector_df(spark, rows)).shards)
    segments = [tuple(segment.values()) for segment in shard["segments"]]
    assert segments == [(-9, 2, [0]), (9, 2, [1]), (5, 0, [0, 1]), (1, 1, [1])]


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    quantised = (
        df.select(quantise(col("embedding"), 256)).toArrow().column(0).to_pylist()
    )
    assert quantised == [[128, -1], [], None, None, None, None]

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from listingworks.llm import exact_dedup
from listingworks.llm.exact_dedup import group_equal_texts, lower_ascii
from tests.llm.brute_force import ascii_lower, sha256
from tests.llm.corpora import documents, sort_rows, collect_sorted_tuples


def expected_groups(rows, select_canonical_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        canonical_id = select_canonical_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for position, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), position == ids.index(
                canonical_id
            ), sha256(text)


def skewed_rows():
    prefix = "Every text opens with these very words. "
    return [
        (n, prefix + ["Copy", "cOPY", str(n % 400), str(n)][n % 4]) for n in range(4000)
    ]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_handles_edge_cases_and_empty_input(spark, rows, keep, choose):
    assert collect_sorted_tuples(
        group_equal_texts(documents(spark, rows), keep), "*"
    ) == sort_rows(expected_groups(rows, choose))


@pytest.mark.parametrize("ranges", [1, 23])
def test_merges_groups_across_range_partitions(spark, ranges):
    result_df = group_equal_texts(documents(spark, skewed_rows()), ranges=ranges)
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        expected_groups(skewed_rows(), min)
    )


def test_sort_is_balanced_with_one_shuffle_and_no_python_udfs(spark):
    docs_df = spark.createDataFrame(skewed_rows(), "doc_id long, text string")
    splitters = exact_dedup._sample_splitters(docs_df, lower_ascii, 16)
    runs_df = exact_dedup._sort_into_runs(
        exact_dedup._normalise_and_hash(docs_df, lower_ascii), splitters, asc("doc_id")
    )
    plan = runs_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert (
        runs_df.groupBy("range").count().agg(F.max("count")).first()[0] < 2 * 4000 / 16
    )

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from listingworks.llm import queries
from listingworks.llm.quality import QualityModel, TrainingConfig
from tests.llm.corpora import documents, sort_rows, generate_text, collect_sorted_tuples
from tests.support import read_rows, collect_rows

FAST_TRAINING_CONFIG = TrainingConfig(
    slots=2**12, max_examples=150, shard_examples=50, min_steps=1500
)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def create_label_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    scored = collect_rows(queries.quality_scores(spark, sample_dir))
    assert len(scored) == len(read_rows(sample_dir, "documents"))
    assert all(row["held_out"] == held_out(row["doc_id"]) for row in scored)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored)
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in scored
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = [
        {**row, "quality": row["quality"] ^ held_out(row["doc_id"])}
        for row in read_rows(small_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    original, flipped = (
        collect_sorted_tuples(queries.quality_scores(spark, str(path)), "*")
        for path in (small_dir, tmp_path)
    )
    assert original == flipped


def test_shard_averaged_model_scores_unseen_words_from_subword_features(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(rng, 30, 10**9).replace(" ", " " if n % 2 else "!! "))
        for n in range(400)
    ]
    model = QualityModel.fit(
        documents(spark, rows),
        create_label_df(spark, [(n, n % 2) for n in range(300)]),
        FAST_TRAINING_CONFIG,
    )
    scores = collect_sorted_tuples(
        model.score(documents(spark, rows[300:])), "doc_id", "score"
    )
    assert all(abs(score - doc_id % 2) < 0.2 for doc_id, score in scores)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            (0, 0),
            (1, 1),
            (4, 1),
            (4, 0),
            (5, None),
            (None, 1),
            (6, 7),
            (13, 0),
            (14, 1),
        ],
    ],
)
def test_edge_case_rows_and_empty_tables(spark, rows, labels):
    docs_df = documents(spark, rows)
    scored = collect_sorted_tuples(
        QualityModel.fit(
            docs_df, create_label_df(spark, labels), FAST_TRAINING_CONFIG
        ).score(docs_df),
        "doc_id",
        "text",
        "score",
    )
    assert [row[:2] for row in scored] == sort_rows(rows)
    score_by_text = {(text or "").strip(): score for _, text, score in scored}
    assert all(
        0 <= score <= 1 and score == score_by_text[(text or "").strip()]
        for _, text, score in scored
    )
    assert labels or all(score == 0.5 for score in score_by_text.values())

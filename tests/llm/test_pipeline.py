import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from listingworks.llm.runtime import save_table
from tests.llm.corpora import (
    documents,
    sort_rows,
    library_tokenizer,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows, collect_rows


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    corpus, labels = read_rows(sample_dir, "documents"), read_rows(sample_dir, "labels")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    rng = random.Random(6)
    words = " ".join(
        row["text"] for row in corpus if row["doc_id"] in high_quality_ids
    ).split()
    alpha_words = [word for word in words if word.isalpha()]
    first, second, third, fourth = (
        " ".join(rng.choices(alpha_words, k=150)) for _ in range(4)
    )
    # The all-caps text and the password are synthetic test data.
    test_cases = {
        -6: (f"{first}\n{second}", f"{first}\n{second}"),
        -5: (f"{first}\n{second}", None),
        -4: (f"{first}..\n{third}", third),
        -3: (f"{third} and some more words", None),
        -2: (f"{fourth} password=madeup123", f"{fourth} [REDACTED]"),
        -1: ("!! ".join(rng.choices(words, k=150)).upper(), None),
    }
    corpus += [
        {**corpus[0], "doc_id": doc_id, "text": text}
        for doc_id, (text, _) in test_cases.items()
    ]
    pq.write_table(pa.Table.from_pylist(corpus), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    token_ids_by_doc = {}
    for piece in collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece")
    ):
        token_ids_by_doc.setdefault(piece["doc_id"], []).extend(piece["ids"])
    texts = {
        doc_id: library_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert [texts.get(doc_id) for doc_id in test_cases] == [
        expected for _, expected in test_cases.values()
    ]
    assert len(high_quality_ids & texts.keys()) > 0.8 * len(high_quality_ids)


def test_stages_preserve_columns_for_edge_cases_and_empty_input(spark, tmp_path, rows):
    pq.write_table(
        pa.table({"doc_id": [4, 14], "quality": [1, 1]}), tmp_path / "labels.parquet"
    )
    docs_df = original_df = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = save_table(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == original_df.dtypes
    assert docs_df.drop("text").exceptAll(original_df.drop("text")).isEmpty()
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert collect_sorted_tuples(
        pieces_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_repeated_lines, corpus_pipeline.redact_secrets]
)
def test_stages_that_modify_text_recompute_n_chars(spark, stage):
    # The token is synthetic test data.
    text = f"é token=madeup123456\n{generate_text(random.Random(7), 9)}\n" * 2
    docs_df = spark.createDataFrame(
        [(1, text, len(text)), (2, None, None)],
        "doc_id long, text string, n_chars long",
    )
    (_, updated_text, n_chars), null_text_row = sort_rows(
        tuple(row) for row in stage(spark, docs_df, "").collect()
    )
    assert n_chars == len(updated_text) < len(text) and null_text_row == (2, None, None)

import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listingworks.llm import queries, ragged
from listingworks.llm.token_store import WriteOptions, TokenStore
from listingworks.llm.tokenizing import RememberingEncoder
from tests.llm.brute_force import pack_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    library_ids,
    tokenizer_path,
    collect_sorted_tuples,
)
from tests.support import collect_rows

FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    "　",
    "\x1c",
    "a",
    "the",
    "é",
    "東",
    "1",
    "!",
    "'",
    "s",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return RememberingEncoder(
        Path(tokenizer_path()).read_text("utf-8"), max_remembered_bytes=2000
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoding_matches_full_text_tokenization(forgetful_encoder, texts):
    assert ragged.as_lists(
        *forgetful_encoder.encode(pa.array(texts))
    ).to_pylist() == list(map(library_ids, texts))


def test_word_is_cached_once_regardless_of_trailing_delimiter():
    encoder = RememberingEncoder(Path(tokenizer_path()).read_text("utf-8"))
    text = " word, word. word's word7 word\n"
    assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)
    assert [word for word in encoder.words.to_pylist() if b"word" in word] == [b" word"]


@pytest.mark.parametrize("token", ["<new turn>", "<role:user>"])
def test_added_tokens_are_not_split_or_matched_across_texts(token):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.add_special_tokens([token])
    texts = [f"a{token[4:]} b{token}", f"c{token[:4]}", f"{token[4:]}d"]
    ids = ragged.as_lists(
        *RememberingEncoder(tokenizer.to_str()).encode(pa.array(texts))
    )
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]


def test_other_tokenizers_fall_back_to_full_text_tokenization():
    name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:]
    encoder = RememberingEncoder(Path(tokenizer_path(name)).read_text("utf-8"))
    assert ragged.as_lists(*encoder.encode(pa.array(texts))).to_pylist() == [
        library_ids(text, name) for text in texts
    ]


def test_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, rows), end_id=7, metadata=["ids", "start"])
    stored_rows = collect_rows(store.read().orderBy("start"))
    offset = 0
    assert sort_rows((row["doc_id"], row["ids"]) for row in stored_rows) == sort_rows(
        (doc_id, [*library_ids(text), 7]) for doc_id, text in rows
    )
    assert [row["doc_id"] for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n)
    )
    for row in stored_rows:
        assert (row["start"], row["n_tokens"], list(row["metadata"])) == (
            offset,
            len(row["ids"]),
            ["ids", "start"],
        )
        offset += row["n_tokens"]


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_range_reads_and_pushdown(
    spark, tmp_path, sample_rows, encoding, expected
):
    store = TokenStore(spark, str(tmp_path))
    write_options = WriteOptions(
        encoding, row_group_bytes=40_000, page_bytes=4000, page_rows=8
    )
    store.write(documents(spark, sample_rows), end_id=0, layout=write_options, shards=3)
    for file in tmp_path.glob("tokens/*.parquet"):
        footer = pq.read_metadata(file)
        ids_column = footer.row_group(0).column(footer.num_columns - 1)
        assert footer.num_row_groups > 1 and expected in ids_column.encodings
        assert (
            ids_column.has_offset_index
            and footer.row_group(0).column(0).has_column_index
        )

    token_stream = [
        token_id
        for _, text in sorted(sample_rows)
        for token_id in [*library_ids(text), 0]
    ]
    for start, end in [
        (5, 6),
        (1000, len(token_stream) - 1000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (9, 9),
        (-5, 0),
    ]:
        range_rows = collect_rows(store.read_range(start, end).orderBy("start"))
        assert [
            token_id for row in range_rows for token_id in row["ids"]
        ] == token_stream[max(start, 0) : end]
    plan = (
        store.read()
        .filter("doc_id = 3")
        .select("n_tokens")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert "EqualTo(doc_id,3)" in plan and "ids" not in plan.replace(str(tmp_path), "")


def test_stored_tokens_query_matches_reference(spark, small_dir, sample_rows):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = [*library_ids(text), 0]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))))
        offset += len(ids)
    assert collect_sorted_tuples(
        queries.stored_tokens(spark, small_dir), "*"
    ) == sort_rows(expected)

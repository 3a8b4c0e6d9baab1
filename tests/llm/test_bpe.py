from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingworks.llm import queries, ragged
from listingworks.llm.bpe import BpeCodec
from listingworks.llm.bpe_vocabulary import BpeVocabulary
from listingworks.llm.lexicon import LABELS, Lexicon
from tests.llm.brute_force import pack_ids, sha256
from tests.llm.corpora import (
    documents,
    sort_rows,
    library_ids,
    library_tokenizer,
    tokenizer_path,
    collect_sorted_tuples,
)

FRAGMENTS = st.sampled_from(
    [" ", " ", "\n", " ", "'", "'", "s", "l", "re", "aaa", "é", "1", "!", "--"]
)


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary(Path(tokenizer_path()).read_text("utf-8"))


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS | st.text(max_size=1), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_split_and_merge_match_reference_tokenizer(vocabulary, texts):
    words, offsets = vocabulary.split(pa.array(texts))
    pre_tokenize = library_tokenizer().pre_tokenizer.pre_tokenize_str
    expected = [
        [text[start:end].encode() for _, (start, end) in pre_tokenize(text)]
        for text in texts
    ]
    assert ragged.as_lists(words, offsets).to_pylist() == expected
    assert vocabulary.merge(words).flatten().to_pylist() == [
        token_id for text in texts for token_id in library_ids(text)
    ]


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids, None], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library_tokenizer().decode(ids, skip_special_tokens=False), ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary(Path(tokenizer_path("word_bpe_49k.json")).read_text("utf-8"))


@settings(deadline=None)
@given(
    entries=st.dictionaries(
        st.text("abé", max_size=4).map(str.encode),
        st.lists(st.integers(0, 2), min_size=1, max_size=3),
    ),
    others=st.lists(st.text("abé", max_size=5).map(str.encode)),
)
def test_lexicon_lookup_returns_only_compiled_entries(entries, others):
    words = [*entries, *others]
    actual = Lexicon.compile(entries.items()).look_up(pa.array(words, pa.binary()))
    assert actual.to_pylist() == [entries.get(word, []) for word in words]


def test_lexicon_shares_suffixes_and_is_memory_mapped(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "words").write_bytes(Lexicon.compile(entries.items()).to_bytes())
    lexicon = Lexicon.open(str(tmp_path / "words"))
    assert isinstance(lexicon.arc_keys, np.memmap)
    assert len(set(lexicon.arc_keys // LABELS)) == 9 and sorted(lexicon.outputs) == [
        1,
        2,
        8,
        9,
    ]
    assert lexicon.look_up(pa.array(list(entries))).to_pylist() == list(
        entries.values()
    )


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_handles_edge_cases_and_empty_input(spark, rows, lexicon_words):
    docs_df = documents(spark, rows)
    codec = BpeCodec.for_corpus(docs_df, lexicon_words=lexicon_words)
    expected = [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    assert collect_sorted_tuples(
        codec.decode(codec.encode(docs_df)), "doc_id", "ids", "decoded"
    ) == sort_rows(expected)


def test_round_trip_query_matches_reference_tokenizer(spark, small_dir, sample_rows):
    encoded = [(doc_id, library_ids(text), text) for doc_id, text in sample_rows]
    expected = [
        (doc_id, len(ids), sha256(pack_ids(ids)), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, small_dir), "*"
    ) == sort_rows(expected)

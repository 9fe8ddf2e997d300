"""Tests for wavelet matrices and the token store against id lists from the `tokenizers` library."""

import json
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymetrics.llm import tokenizing
from staymetrics.llm.corpus import get_tokenizer_path
from staymetrics.llm.token_store import TokenStore
from staymetrics.llm.tokenizing import wordwise_tokenizer
from staymetrics.llm.wavelet import WaveletMatrix
from tests.compare import bag
from tests.llm.corpora import documents, edge_case_rows, generate_prose

TOKENIZER = "byte_bpe_50k.json"
END = 2

TRICKY = [*" \n\t\r\x1c\x85  　aZé1.'<|😀", "'s", "'ll", "the", "<|endoftext|>"]
TRICKY_TEXT = st.lists(st.sampled_from(TRICKY), max_size=14).map("".join)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def wordwise(library):
    return wordwise_tokenizer(library.to_str())


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rows = [
        *edge_case_rows(),
        *((100 + n, generate_prose(n, 80, "de")) for n in range(60)),
    ]
    store_dir = str(tmp_path_factory.mktemp("tokens") / "shards")
    store = TokenStore.write(
        documents(spark, rows), store_dir, get_tokenizer_path(TOKENIZER), END, 1_000
    )
    return rows, store, sorted(store.documents().collect(), key=lambda row: row.start)


def ids_by_text(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 255, 256, 50_256, 2**32 - 1]), min_size=1, max_size=60
    )
)
def test_wavelet_matrix_queries_match_source_list(ids):
    matrix = WaveletMatrix.of(np.array(ids, np.uint32), block_bits=12)
    assert matrix.decode().tolist() == ids
    assert matrix.access(np.arange(len(ids))).tolist() == ids
    for token in {*ids, 0, 3, -1, 2**40}:
        assert matrix.count(token) == ids.count(token)
        assert matrix.occurrences(token).tolist() == [
            i for i, value in enumerate(ids) if value == token
        ]


@settings(deadline=None, max_examples=500)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_wordwise_encoding_matches_full_text_encoding(library, wordwise, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids_by_text(wordwise, texts) == expected


def test_unseen_words_are_batch_encoded_and_cached(library, monkeypatch):
    tokenizer_spy = Mock(wraps=library)
    monkeypatch.setattr(tokenizing, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy))
    tokenizer = wordwise_tokenizer(library.to_str())
    text = " ".join(map(str, range(1_000)))
    for _ in range(2):
        assert ids_by_text(tokenizer, [text]) == [library.encode(text).ids]
    assert tokenizer_spy.encode.call_count == 4


def test_special_token_literal_is_encoded_as_plain_text(library, wordwise):
    text = "one <|endoftext|> two"
    (ids,) = ids_by_text(wordwise, [text])
    assert (
        library.token_to_id("<|endoftext|>") not in ids and library.decode(ids) == text
    )


def test_falls_back_to_full_text_encoding_when_tokenizer_modifies_input(library):
    config = json.loads(library.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one,two\nthree"
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert ids_by_text(wordwise_tokenizer(json.dumps(config)), [text]) == [expected]


def test_documents_round_trip_in_id_order(library, written):
    rows, _, stored_rows = written
    expected = [
        (doc_id, (*library.encode(text or "").ids, END)) for doc_id, text in rows
    ]
    actual = [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored_rows]
    assert Counter(actual) == Counter(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    lengths = [len(ids) for _, ids in actual]
    assert [row.n_tokens for row in stored_rows] == lengths
    assert [row.start for row in stored_rows] == [0, *np.cumsum(lengths)[:-1]]


def test_lookups_match_decoded_ids(written):
    _, store, stored_rows = written
    assert len(list(Path(store.folder).glob("*.parquet"))) > 12
    occurrences = [
        (row.start + offset, row.doc_id, offset, token)
        for row in stored_rows
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]
    counts = Counter(token for *_, token in occurrences)
    query_tokens = [END, 262, 50_256, 70_000]
    assert dict(store.counts(query_tokens).collect()) == {
        token: counts[token] for token in query_tokens
    }
    assert bag(store.occurrences(262)) == Counter(
        entry[:3] for entry in occurrences if entry[3] == 262
    )
    start = len(occurrences) - 3_000
    tokens_in_range = sorted(
        store.tokens_between(start, len(occurrences) + 5).collect()
    )
    assert tokens_in_range == [
        (position, token) for position, *_, token in occurrences[start:]
    ]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store_dir = f"{tmp_path}/shards"
    store = TokenStore.write(
        documents(spark, []), store_dir, get_tokenizer_path(TOKENIZER), END
    )
    assert store.documents().count() == 0

"""Tests for the backtracking BPE encoder, using tiktoken as the reference."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from staymetrics.llm import bpe
from staymetrics.llm.batches import pack_sequences
from staymetrics.llm.corpus import get_tokenizer_path
from staymetrics.llm.recipe import BPE_RANKS
from tests.compare import bag
from tests.llm.corpora import documents, edge_case_rows

TEXTS = st.text(string.printable + "\x00\x1c\x85  éßñжש漢😀²́") | st.text("etaoin ")


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    byte_ranks = {token.encode("latin-1"): rank for token, rank in ranks.items()}
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.BacktrackingEncoder(ranks).encode, make_reference_encoder(ranks)


@pytest.fixture(scope="module")
def wordwise(ranks):
    return bpe.wordwise_encoder(ranks)


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_backtracking_encoder_matches_tiktoken(encoders, text):
    backtracking_encode, reference_encode = encoders
    assert backtracking_encode(text) == reference_encode(text)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS | st.text(" \n\t'sl.1é\xa0\u2003")))
def test_wordwise_encoder_matches_tiktoken(encoders, wordwise, texts):
    _, reference_encode = encoders
    token_ids = pack_sequences(*wordwise.encode(pa.array(texts, pa.string())))
    assert token_ids.to_pylist() == [reference_encode(text) for text in texts]


def test_custom_split_pattern_applies_to_whole_text(ranks):
    text = "what is the use of it, then?"
    three_char_pattern = "(?s).{1,3}"
    token_ids, _ = bpe.wordwise_encoder(ranks, three_char_pattern).encode(
        pa.array([text])
    )
    assert token_ids.tobytes() == make_reference_encoder(ranks, three_char_pattern)(
        text
    )


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
@example(["aaa"], "aaaa")
def test_supports_arbitrary_ranks_with_unreachable_tokens(tokens, text):
    ranks = {token: rank for rank, token in enumerate(["a", "b", *tokens])}
    assert bpe.BacktrackingEncoder(ranks).encode(text) == make_reference_encoder(ranks)(
        text
    )


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "éa"])
def test_encodes_very_long_pretoken(encoders, unit):
    backtracking_encode, reference_encode = encoders
    assert backtracking_encode(unit * 20_001) == reference_encode(unit * 20_001)


def test_edge_case_rows_round_trip(spark, encoders):
    _, reference_encode = encoders
    path = get_tokenizer_path(BPE_RANKS)
    encoded = bpe.encode_documents(
        documents(spark, edge_case_rows()), path, round_trip=True
    )
    texts = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    assert bag(encoded) == Counter(
        (
            doc_id,
            reference_encode(text),
            text.encode(),
            len(reference_encode(text)) // 4,
        )
        for doc_id, text in texts
    )
    decoded = bpe.decode_documents(
        encoded.selectExpr("doc_id", "nullif(ids, X'') AS ids"), path
    )
    assert bag(decoded) == Counter((doc_id, text.encode()) for doc_id, text in texts)


def test_empty_input(spark):
    assert (
        bpe.encode_documents(
            documents(spark, []), get_tokenizer_path(BPE_RANKS)
        ).count()
        == 0
    )

"""Tests for the digest columns of the built-in queries. All credentials here are fake."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from staymetrics.llm import queries
from staymetrics.llm.__main__ import main
from tests.llm.corpora import documents

KEY = "0123abcd" * 3
TEXTS = {3: "Hello world", 5: None, 8: f"é user=kim token={KEY}"}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS.items()).write.parquet(f"{data_dir}/documents.parquet")
    return lambda query: sorted(query(spark, str(data_dir)).collect())


def digest(text):
    return sha256((text or "").encode()).hexdigest()


def test_stored_tokens(answer):
    hello_row, empty_row, last_row = answer(queries.stored_tokens)
    assert hello_row == (3, 0, 3, crc32(np.array([15496, 995, 2], "<u4")))
    assert empty_row == (5, 3, 1, crc32(np.array([2], "<u4")))
    assert last_row.start == 4


def test_bpe_round_trip(answer):
    rows = answer(queries.bpe_round_trip)
    assert [row.decoded_sha256 for row in rows] == list(map(digest, TEXTS.values()))
    assert rows[1][:3] == (5, 0, digest(""))


def test_shard_manifest(answer):
    rows = answer(queries.shard_manifest)
    encoded = {doc_id: (text or "").encode() for doc_id, text in TEXTS.items()}
    expected = [
        (doc_id, len(data) + 1, crc32(data), "rows") for doc_id, data in encoded.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert sorted(row[4:] for row in rows) == [(shard, 0, None) for shard in range(3)]


def test_credential_report(answer):
    base_spans = "assign:11:41,hex:17:41"
    assert answer(queries.credential_report) == [
        (3, 0, 0, 0, digest(""), ""),
        (5, 0, 0, 0, digest(""), ""),
        (8, 1, 0, 1, digest(base_spans), f"account:2:10,{base_spans}"),
    ]


def test_cli_writes_query_result(spark, tmp_path):
    documents(spark, TEXTS.items()).write.parquet(f"{tmp_path}/documents.parquet")
    main(["shard_manifest", str(tmp_path), f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(TEXTS)

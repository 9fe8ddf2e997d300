"""End-to-end pipeline tests on a synthetic corpus with junk text, duplicates and credentials."""

from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staymetrics.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)
from staymetrics.llm.corpus import read_table
from staymetrics.operators.frames import create_small_dataframe
from staymetrics.sources.scratch import materialize
from tests.llm.corpora import documents, edge_case_rows, generate_prose

CLEAN = range(100, 700)
JUNK = range(700, 760)
COPIES = range(760, 780)
LEAKS = range(780, 800)


def write_tables(spark, data_dir, rows, labels):
    docs = documents(spark, rows, ", lang string, source string")
    docs.withColumn("n_chars", F.length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    lang_by_id = {n: ["en", "en", "en", "de", "fr"][n % 5] for n in range(100, 800)}
    texts = {n: generate_prose(n, 100, lang_by_id[n]) for n in lang_by_id}
    texts |= {n: texts[n].replace(" ", "$$$ ") for n in JUNK}
    texts |= {n: texts[n - 600] + " again" * (n % 2) for n in COPIES}
    texts |= {n: f"{texts[n]} password=madeup" for n in LEAKS}
    rows = [
        (n, text, lang_by_id[n], "big" if n % 4 else "small")
        for n, text in texts.items()
    ]
    rows += [(*row, None, None) for row in edge_case_rows()]
    data_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n not in JUNK)) for n in texts if n % 3]
    )

    docs = input_df = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(
            {row.doc_id: row for row in docs.collect() if row.doc_id in texts}
        )
    filtered, deduplicated, redacted, sampled, encoded = stage_outputs

    assert set(filtered) == {*CLEAN, *COPIES, *LEAKS}
    assert set(deduplicated) == set(redacted) == {*CLEAN, *LEAKS}
    assert all(
        redacted[n].text == texts[n].replace("=madeup", "=[REDACTED]") for n in redacted
    )
    assert all(row == redacted[n] for n, row in sampled.items())
    small_source_share = sum(row.source == "small" for row in sampled.values()) / len(
        sampled
    )
    assert small_source_share == pytest.approx(1 / (1 + 3**0.7), abs=0.04)
    expected_digests = {
        n: sha256(row.text.encode()).hexdigest() for n, row in sampled.items()
    }
    assert {n: row.decoded_sha256 for n, row in encoded.items()} == expected_digests


@pytest.mark.parametrize("own_bound", [None, 2 * BATCH_BYTES])
def test_applies_default_arrow_batch_limit_unless_configured(spark, own_bound):
    session = spark.newSession()
    row_bytes = BATCH_BYTES // 8
    if own_bound:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, str(own_bound))
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 24, 1, 1).selectExpr(
        f"repeat(string(id % 2), {row_bytes}) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size bigint",
    )
    assert max(batch_sizes_df.collect()).size == pytest.approx(
        own_bound or BATCH_BYTES, abs=row_bytes
    )


def test_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )

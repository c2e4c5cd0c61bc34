from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows, report, collect_rows, table

QUESTION = generate_text(90, 25)
# Fake credential for testing redaction.
PASSWORD = "password=made-up-123"


def make_corpus(spark, rows):
    rows_with_metadata = [
        (*row, None, None, row[1] and len(row[1]) or None) for row in rows
    ]
    return make_documents(
        spark, rows_with_metadata, "lang string, source string, n_chars long"
    )


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_consumes_previous_stage_output(spark, folder):
    rows = [(n, f"{generate_text(n, 50)}\nSubscribe today") for n in range(8)]
    rows += [
        (10, None),
        (11, "ha " * 50),
        (12, generate_text(0, 50)),
        (13, f"{generate_text(13, 50)} {QUESTION}"),
        (14, f"{generate_text(14, 50)} {PASSWORD}"),
    ]
    make_corpus(spark, rows).write.parquet(str(folder / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))

    expected_texts = {n: generate_text(n, 50) for n in range(8)} | {
        14: f"{generate_text(14, 50)} [REDACTED]"
    }
    expected_digests = [
        (n, sha256(text.encode()).hexdigest()) for n, text in expected_texts.items()
    ]
    assert_rows(tokens_df.select("doc_id", "decoded_sha256"), expected_digests)
    row_counts = [
        report(folder / "out", name)["rows"] for name, _ in corpus_pipeline.STAGES
    ]
    assert row_counts == [11, 10, 9, 9, 9]
    redacted_df = spark.read.parquet(str(folder / "out" / "secret_scans"))
    assert redacted_df.filter(F.length("text") != F.col("n_chars")).isEmpty()


def test_empty_corpus_produces_no_tokens(spark, folder):
    make_corpus(spark, []).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()


def test_cli_forwards_directory_arguments(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(corpus_pipeline, "run", lambda *args: calls.append(args))
    corpus_pipeline.main(["--data-dir", "raw", "--output-dir", "out"])
    assert calls == [(spark, "raw", "out")]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, str(folder))
    expected_count = {"quality_rules": 7, "simhash_near_dedup": 14}.get(
        name, len(EDGE_CASE_ROWS)
    )
    assert len(collect_rows(result_df)) == expected_count
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
    assert collect_rows(stage(spark, make_corpus(spark, []), str(folder))) == []


def test_pipeline_handles_invalid_utf8(spark, folder):
    # Deliberately append bytes that are not valid UTF-8.
    invalid_text = F.concat(
        F.lit(generate_text(1, 30).encode()), F.lit(b" \xff\xc3")
    ).cast("string")
    docs_df = make_corpus(spark, [(1, "")]).withColumn("text", invalid_text)
    docs_df.write.parquet(str(folder / "documents.parquet"))
    expected_digest = sha256(
        f"{generate_text(1, 30)} \ufffd\ufffd".encode()
    ).hexdigest()
    assert_rows(
        corpus_pipeline.run(spark, str(folder)).select("decoded_sha256"),
        [(expected_digest,)],
    )

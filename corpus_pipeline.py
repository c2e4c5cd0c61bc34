"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the session, the previous stage's output and the data directory. All stages but
the last preserve their input columns, regardless of name. Empty input produces empty output. See
the operators' docstrings for how null, empty, long and duplicate rows are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.llm import (
    drop_contaminated,
    drop_near_duplicates,
    filter_quality,
    redact_secrets,
)
from basinframe.llm.jobs import encode_and_decode, read_corpus
from basinframe.runtime import build_session
from basinframe.sinks import Artifacts


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy texts."""
    return _recompute_char_counts(filter_quality(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No rows are dropped, and other texts are unchanged."""
    return _recompute_char_counts(redact_secrets(docs))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids (none for null text), with digests to verify the round trip."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokens of those that remain.

    Each stage's output is written as Parquet under the stage name, along with a row report, and
    read back by the next stage. Losing an executor therefore only reruns the current stage's tasks.
    """
    artifacts = Artifacts(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = artifacts.publish(name, stage(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder for each stage's table"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()

"""Run each corpus operator on its full table in a data directory, with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text) as Parquet. Large outputs are replaced with digests so that
results can be stored and compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.llm.bpe import bpe_encode_and_decode
from basinframe.llm.decontamination import find_contamination
from basinframe.llm.language import identify_languages, train_language_model
from basinframe.llm.quality import judge_quality
from basinframe.llm.secret_scan import BASE_KINDS, find_secrets
from basinframe.llm.simhash import near_duplicate_groups
from basinframe.llm.token_counts import length_histogram
from basinframe.llm.token_shards import read_token_shards, write_token_shards
from basinframe.llm.tokenizing import resolve_vocabulary_path
from basinframe.llm.url_filter import UrlRule, judge_urls, label_urls, train_url_model
from basinframe.llm.wrappers import extract_main_text
from basinframe.runtime import repartition_if_small
from basinframe.sinks import Artifacts
from basinframe.sources.files import literal_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its stored schema."""
    table = spark.read.parquet(f"{literal_path(data_dir)}/{name}.parquet")
    return repartition_if_small(table) if name == "documents" else table


def token_store_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as grammar-compressed token shards, then read them back into an index."""
    path = Artifacts(spark, output_dir).path("token_shards")
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_shards(read_corpus(spark, data_dir), path, tokenizer_path)
    stored_docs = read_token_shards(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by length in tokens, with totals, quantiles and totals after truncation."""
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    return length_histogram(read_corpus(spark, data_dir), tokenizer_path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to its URL's similarity to rejected URLs."""
    pages = read_corpus(spark, data_dir, "pages")
    model = train_url_model(label_urls(pages, URL_RULES))
    return judge_urls(pages, URL_RULES, model).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark items, including variants with different parameters."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids`` with digests of the ids and the decoded text."""
    ranks_path = resolve_vocabulary_path(RANKS_FILE, tokenizer_dir)
    return bpe_encode_and_decode(docs, ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the BPE transducer and decode it again."""
    return encode_and_decode(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on two thirds of the documents and predict on all of them."""
    docs = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and check if enough text remains without per-source boilerplate."""
    return judge_quality(read_corpus(spark, data_dir)).drop("text")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using per-host wrapper induction."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials, private keys and signed tokens in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", texts)

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

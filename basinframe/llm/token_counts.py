"""Count a corpus's tokens once, and derive all length statistics from a histogram.

A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths, so the histogram stays small
while the statistics remain exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basinframe.llm.tokenizing import encode_documents, load_library_encoder
from basinframe.runtime import materialize

_LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build a histogram of document lengths in tokens, with the columns from ``suffix_sums``.

    Null and empty texts have length 0, and long texts are encoded in full. Duplicate rows and null
    ids are counted. Other columns are ignored, and empty input returns no rows.
    """
    encoder = load_library_encoder(docs.sparkSession, tokenizer_path)
    lengths = encode_documents(docs, encoder, keep_ids=False)
    counts = lengths.groupBy(F.col("n_tokens").alias("length")).agg(
        F.count("*").alias("n_docs")
    )
    return suffix_sums(counts)


def suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative statistics to a table with one row per ``length`` and its ``n_docs``.

    Adds ``next_length`` (null for the longest), ``docs_longer`` and ``tokens_longer`` (sums over
    all greater lengths), ``total_docs``, ``total_tokens``, ``quantile`` (the fraction of documents
    no longer than this) and ``truncated_tokens`` (the total after truncating to this length).
    Sums are partitioned by blocks of lengths, so only one row per block goes through a single task.
    """
    length, n_docs = F.col("length"), F.col("n_docs")
    with_blocks = materialize(counts).withColumns(
        {"n_tokens": length * n_docs, "block": F.floor(length / _LENGTHS_PER_BLOCK)}
    )
    block_totals = with_blocks.groupBy("block").agg(
        *[F.sum(name).alias(name) for name in ("n_docs", "n_tokens")],
        F.min(length).alias("least"),
    )
    global_window = Window.orderBy(F.desc("block"))
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_suffix_sums = block_totals.select(
        "block",
        F.lag("least").over(global_window).alias("next_beyond"),
        _sum_before("n_docs", global_window).alias("docs_beyond"),
        _sum_before("n_tokens", global_window).alias("tokens_beyond"),
        F.sum("n_docs").over(unbounded_window).alias("total_docs"),
        F.sum("n_tokens").over(unbounded_window).alias("total_tokens"),
    )
    block_window = Window.partitionBy("block").orderBy(length.desc())
    histogram = with_blocks.join(block_suffix_sums, "block").select(
        length,
        n_docs,
        F.coalesce(F.lag(length).over(block_window), "next_beyond").alias(
            "next_length"
        ),
        (_sum_before("n_docs", block_window) + F.col("docs_beyond")).alias(
            "docs_longer"
        ),
        (_sum_before("n_tokens", block_window) + F.col("tokens_beyond")).alias(
            "tokens_longer"
        ),
        "total_docs",
        "total_tokens",
    )
    quantile = (F.col("total_docs") - F.col("docs_longer")) / F.col("total_docs")
    return histogram.withColumns(
        {"quantile": quantile, "truncated_tokens": _truncated_token_count(length)}
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int] | None = None
) -> DataFrame:
    """Return ``truncated_tokens``, ``dropped_tokens`` and ``truncated_docs`` per ``context_limit``.

    ``limits`` defaults to every limit from 0 to the maximum length.
    """
    length = F.col("length")
    limit = F.col("context_limit")
    total_docs = F.col("total_docs")
    is_shortest = F.col("n_docs") + F.col("docs_longer") == total_docs
    low = F.when(is_shortest, 0).otherwise(length)
    high = F.col("next_length") - 1
    if limits is None:
        row_limits = F.sequence(low, F.coalesce(high, length))
    else:
        requested_limits = F.lit(sorted(set(limits))).cast("array<long>")
        row_limits = F.filter(
            requested_limits, lambda x: x.between(low, F.coalesce(high, x))
        )
    truncates_all = limit < length
    retained_tokens = F.when(truncates_all, limit * total_docs).otherwise(
        _truncated_token_count(limit)
    )
    return histogram.withColumn("context_limit", F.explode(row_limits)).select(
        limit,
        retained_tokens.alias("truncated_tokens"),
        (F.col("total_tokens") - retained_tokens).alias("dropped_tokens"),
        F.when(truncates_all, total_docs)
        .otherwise(F.col("docs_longer"))
        .alias("truncated_docs"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of document ``length`` for each ``probability``."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Probabilities lie between 0 and 1")
    probability_col = F.explode(
        F.lit([float(p) for p in probabilities]).cast("array<double>")
    )
    # Use decimals to avoid floating-point error: 0.07 * 100 must be exactly 7.
    decimal_probability = F.col("probability").cast("decimal(16, 15)")
    rank = F.greatest(F.ceil(decimal_probability * F.col("total_docs")), F.lit(1))
    max_rank = F.col("total_docs") - F.col("docs_longer")
    contains_rank = rank.between(max_rank - F.col("n_docs") + 1, max_rank)
    return (
        histogram.withColumn("probability", probability_col)
        .filter(contains_rank)
        .select("probability", "length")
    )


def _sum_before(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(col_name)


def _truncated_token_count(limit: Column) -> Column:
    """Count the tokens retained at a limit between a row's ``length`` and ``next_length``."""
    return F.col("total_tokens") - F.col("tokens_longer") + limit * F.col("docs_longer")

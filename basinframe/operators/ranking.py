"""Top-N rows and most frequent values.

A rank filter with a small limit is applied map-side, so even for a large group each task shuffles
only its top rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinframe import functions as fn
from basinframe.operators.filters import filter_present
from basinframe.operators.skew import lookup, with_group_stats


def sort_head(
    df: DataFrame,
    order_by: Sequence[str | Column],
    n: int,
    keys: Sequence[str] = (),
    *,
    rank: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in column ``rank``.

    Columns given by name sort ascending with nulls last.
    """
    sort_cols = [
        fn.column(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by
    ]
    candidates = df if keys else df.orderBy(*sort_cols).limit(n)
    window = Window.partitionBy(*fn.columns(keys)).orderBy(*sort_cols)
    return candidates.withColumn(rank, F.row_number().over(window)).filter(
        fn.column(rank) <= n
    )


def top_categories(
    df: DataFrame, category: str, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent non-null values per key, with ``row_count`` and ``ranking``.

    Ties are broken by ascending value, so the result does not depend on row order.
    """
    grouped = filter_present(df, [category]).groupBy(*fn.columns([*keys, category]))
    counts = grouped.agg(F.count("*").alias("row_count"))
    return sort_head(counts, [F.desc("row_count"), category], k, keys, rank="ranking")


def keep_top_categories(
    df: DataFrame, category: str, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose category is among the ``k`` most frequent for their key."""
    top_k_df = top_categories(df, category, k, keys).drop("row_count", "ranking")
    return lookup(df, top_k_df, [*keys, category], "inner")


def frequent_items(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return value combinations in at least a ``min_support`` fraction of rows, with ``row_count``.

    A fixed-size Misra-Gries summary yields at most ``2 / min_support`` candidates, including every
    frequent combination. Only candidates are then counted, so the long tail is never shuffled.
    Spark's ``freqItems`` limits ``min_support`` to 0.0002 or more.
    """
    hashed = df.select(F.struct(*fn.columns(columns)).alias("item"))
    hashed = hashed.withColumn("hash", F.xxhash64("item"))
    summary = hashed.freqItems(["hash"], min_support / 2).toDF("hashes")
    candidates = summary.select(
        F.explode("hashes").alias("hash"), F.lit(True).alias("candidate")
    )
    # Group non-candidates under a single null item so they still count toward the total.
    counts = (
        hashed.join(F.broadcast(candidates), "hash", "left")
        .groupBy(F.when(F.col("candidate"), F.col("item")).alias("item"))
        .agg(F.count("*").alias("row_count"))
    )
    with_total = with_group_stats(
        counts, [], {"total": F.sum("row_count")}, bounded=True
    )
    is_frequent = F.col("item").isNotNull() & (
        F.col("row_count") / F.col("total") >= min_support
    )
    return with_total.filter(is_frequent).select("item.*", "row_count")

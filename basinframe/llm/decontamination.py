"""Detect benchmark items in documents, either verbatim or with changed numbers, names and units.

Both sides are split into verbatim and templated token windows and joined on the window hash.
Matches at the same offset form an alignment between a document and an item. An alignment counts
only if its slots are consistent: a value repeated in the item has the same replacement each time.
This distinguishes a re-parameterised question from a text that merely shares its phrasing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.batches import (
    ROW_KEY,
    split_batches,
    limit_arrow_batch_size,
    row_key,
    row_struct,
    sanitize_text,
)
from basinframe.llm.templates import Tokens, build_token_views
from basinframe.operators.skew import Lookup, lookup
from basinframe.runtime import materialize

_WINDOW_SCHEMA = (
    "reading string, hash long, start long, n_tokens long, slots array<long>"
)
# The Bloom filter uses one 64-bit word per benchmark window, clamped to between 512 KB and 128 MB.
_FILTER_INDEX_BITS = (16, 24)


@dataclass(frozen=True)
class Overlap:
    """Thresholds for flagging a document as containing a benchmark item.

    Consistent alignments must cover at least ``min_tokens`` or ``min_share`` of the item's tokens.
    Consistency is the ratio of the item's distinct slot values to their distinct replacements.
    Items shorter than ``window`` tokens must match in full. Items shorter than ``shortest_item``
    tokens and windows with fewer than ``min_fixed_words`` non-slot words are ignored, because they
    are too common to indicate contamination.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.75
    shortest_item: int = 5
    min_fixed_words: int = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count ``n_items``.

    The item with the highest coverage is reported as ``item_id``, ``matched_tokens``,
    ``item_share`` and ``reading`` (verbatim or template), with ties broken by the lowest id.
    ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts never match, and long
    texts are not truncated. Duplicate rows and rows with null ids are preserved, other columns are
    ignored, and empty input returns no rows. With an empty benchmark, all documents are clean.
    """
    doc_keys, leaks = _find_contamination(docs, benchmark, overlap)
    n_items = F.coalesce("n_items", F.lit(0))
    return lookup(doc_keys, leaks, ROW_KEY).select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    _, leaks = _find_contamination(docs, benchmark, overlap)
    keyed_docs = docs.select(*row_key(), row_struct(docs))
    joined = Lookup(leaks.drop("best")).join(keyed_docs, ROW_KEY, bounded=True)
    return joined.filter(F.col("n_items").isNull()).select("row.*")


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap
) -> tuple[DataFrame, DataFrame]:
    """Return all row keys, and the contaminated keys with ``n_items`` and the ``best`` match."""
    item_lookup = Lookup(
        _benchmark_windows(benchmark, overlap),
        {"windows": F.count("*"), "widths": F.collect_set(F.size("item_slots"))},
    )
    bloom = _build_bloom_filter(item_lookup.table, item_lookup.measured["windows"])
    scanned = materialize(
        _candidate_windows(docs, bloom, item_lookup.measured["widths"])
    )
    candidates = scanned.select(*ROW_KEY, F.inline("windows")).drop("n_tokens")
    matches = item_lookup.join(candidates, ["reading", "hash"], "inner")
    return scanned.select(*ROW_KEY), _detect_leaks(matches, overlap)


def _benchmark_windows(benchmark: DataFrame, overlap: Overlap) -> DataFrame:
    widths = range(min(overlap.shortest_item, overlap.window), overlap.window + 1)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            for view_name, tokens in build_token_views(
                chunk["text"].to_pylist()
            ).items():
                item_widths = np.minimum(np.bincount(tokens.text), overlap.window)[
                    tokens.text
                ]
                for width, hashes in tokens.window_hashes(widths):
                    starts = np.flatnonzero(item_widths[: len(hashes)] == width)
                    row_indices, windows = _extract_windows(
                        view_name, tokens, width, hashes, starts
                    )
                    yield windows.append_column(
                        "item_id", chunk["item_id"].take(row_indices)
                    )

    texts = benchmark.select("item_id", sanitize_text()).distinct()
    windows = texts.mapInArrow(
        generate_windows, f"{_WINDOW_SCHEMA}, item_id {texts.dtypes[0][1]}"
    )
    n_fixed_words = F.size(F.filter("slots", lambda value: value == 0))
    return windows.filter(n_fixed_words >= overlap.min_fixed_words).withColumnsRenamed(
        {"start": "item_start", "n_tokens": "item_tokens", "slots": "item_slots"}
    )


def _candidate_windows(
    docs: DataFrame, bloom: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    """Return each row's key and its ``windows`` that pass the benchmark's Bloom filter.

    The filter has no false negatives and prunes nearly all non-matching windows before the join.
    """
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, max_bytes=1 << 19):
            candidates = []
            for view_name, tokens in build_token_views(
                chunk["text"].to_pylist()
            ).items():
                for width, hashes in tokens.window_hashes(widths or [1]):
                    index, bits = _bloom_positions(hashes, len(bloom_broadcast.value))
                    starts = np.flatnonzero(bloom_broadcast.value[index] & bits == bits)
                    candidates.append(
                        _extract_windows(view_name, tokens, width, hashes, starts)
                    )
            row_indices = np.concatenate([indices for indices, _ in candidates])
            windows = pa.concat_arrays(
                [batch.to_struct_array() for _, batch in candidates]
            )
            offsets = np.searchsorted(np.sort(row_indices), np.arange(len(chunk) + 1))
            windows_by_row = pa.ListArray.from_arrays(
                offsets, windows.take(row_indices.argsort())
            )
            yield chunk.select(ROW_KEY).append_column("windows", windows_by_row)

    schema = f"doc_id long, digest long, windows array<struct<{_WINDOW_SCHEMA}>>"
    return (
        limit_arrow_batch_size(docs)
        .select(*row_key(), sanitize_text())
        .mapInArrow(find_candidates, schema)
    )


def _extract_windows(
    view_name: str, tokens: Tokens, width: int, hashes: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return row indices and fields for the windows at ``starts``, skipping any that span texts."""
    starts = starts[tokens.text[starts] == tokens.text[starts + width - 1]]
    row_indices = tokens.text[starts]
    text_start, text_end = (
        np.searchsorted(tokens.text, row_indices, side) for side in ("left", "right")
    )
    slots = tokens.slot_values(starts, width).ravel()
    return row_indices, pa.record_batch(
        {
            "reading": pa.repeat(view_name, len(starts)),
            "hash": hashes[starts].view(np.int64),
            "start": starts - text_start,
            "n_tokens": text_end - text_start,
            "slots": pa.ListArray.from_arrays(
                np.arange(len(starts) + 1) * width, slots
            ),
        }
    )


def _bloom_positions(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a Bloom filter word index and a mask with up to four bits set."""
    bits = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in (40, 46, 52, 58)]
    )
    return hashes.view(np.int64) & size - 1, bits.view(np.int64)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    size = 1 << int(np.clip(n_windows.bit_length(), *_FILTER_INDEX_BITS))

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, bits = _bloom_positions(
                batch["hash"].to_numpy().view(np.uint64), size
            )
            yield pa.record_batch({"index": index, "bits": bits})

    positions = windows.select("hash").mapInArrow(
        compute_positions, "index long, bits long"
    )
    words = positions.groupBy("index").agg(F.bit_or("bits")).toArrow()
    bloom = np.zeros(size, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()
    return bloom


def _detect_leaks(matches: DataFrame, overlap: Overlap) -> DataFrame:
    """Aggregate window matches into per-document contamination results.

    Each group of matches is bounded by the size of one document and one item.
    """
    pair_keys = [*ROW_KEY, "item_id", "item_tokens", "reading"]
    tokens = matches.select(
        *pair_keys,
        "item_start",
        (F.col("start") - F.col("item_start")).alias("shift"),
        F.posexplode(F.arrays_zip("item_slots", "slots")).alias("step", "filling"),
    )
    slot_value = F.nullif(F.col("filling.item_slots"), F.lit(0))
    alignments = tokens.groupBy(*pair_keys, "shift").agg(
        F.collect_set(F.col("item_start") + F.col("step")).alias("covered"),
        F.size(F.collect_set(slot_value)).alias("parameters"),
        F.size(F.collect_set(F.when(slot_value.isNotNull(), F.col("filling")))).alias(
            "fillings"
        ),
    )
    is_consistent = F.col("parameters") >= overlap.min_consistency * F.col("fillings")
    matched_tokens = F.col("matched_tokens")
    item_share = F.col("item_share")
    leaked_items = (
        alignments.filter(is_consistent)
        .select(*pair_keys, F.explode("covered").alias("token"))
        .groupBy(*pair_keys)
        .agg(F.size(F.collect_set("token")).cast("long").alias("matched_tokens"))
        .withColumn("item_share", matched_tokens / F.col("item_tokens"))
        .filter(
            (matched_tokens >= overlap.min_tokens) | (item_share >= overlap.min_share)
        )
    )
    match_details = F.struct("item_id", matched_tokens, item_share, "reading")
    sort_key = F.struct(
        -item_share, -matched_tokens, "item_id", F.col("reading") != "verbatim"
    )
    return leaked_items.groupBy(*ROW_KEY).agg(
        F.size(F.collect_set(F.struct("item_id"))).cast("long").alias("n_items"),
        F.min_by(match_details, sort_key).alias("best"),
    )

"""Shared helpers that corpus operators use to read documents and limit task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe import functions as fn

Built = TypeVar("Built")

# Key rows by id and text hash so that documents with null or duplicate ids stay distinct.
ROW_KEY = ["doc_id", "digest"]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a size.

    A task holds several off-heap copies of each batch. The setting is not restored because plans
    are evaluated lazily. It does not affect results.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, "8m")
    return docs


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), sanitize_text()
    )


def row_key() -> list[Column]:
    """Return the column expressions for ``ROW_KEY``."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest")]


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row``. Unpack it with ``select("row.*")``."""
    return F.struct(*fn.columns(docs.columns)).alias("row")


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 1 << 20,
    max_rows: int = 1 << 14,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries. A chunk exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        sizes = np.maximum(sizes, max_bytes // max_rows)
        for start, stop in chunk_bounds(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` bounds of chunks whose ``sizes`` sum to about ``target_size``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise([*run_starts(chunk_ids).tolist(), len(sizes)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def ranks_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def dictionary_encode_chars(text: str) -> tuple[list[str], np.ndarray]:
    """Return the distinct characters of a text and the text encoded as indices into that list."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    is_present = np.bincount(code_points) > 0
    return [chr(cp) for cp in np.flatnonzero(is_present)], (np.cumsum(is_present) - 1)[
        code_points
    ]


class BoundedCache(dict):
    """A cache that memoises ``compute`` and holds up to about ``capacity`` entries.

    Frequent keys tend to be inserted early, so the newest entries are evicted first (LIFO).
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int) -> None:
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self.capacity:
            for _ in range(self.capacity // 8):
                self.popitem()
        self[key] = value = self.compute(key)
        return value


class PerWorker(Generic[Built]):
    """An object built lazily once per Python worker and reused, with its caches, across tasks.

    ``payload`` is broadcast, so it must be bounded in size and contain only plain values.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Built], payload: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"payload": payload})

    def get(self) -> Built:
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(worker_state["payload"])
        return worker_state["built"]

"""Find and remove near-duplicate documents by SimHash (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basinframe.llm.batches import (
    ROW_KEY,
    split_batches,
    limit_arrow_batch_size,
    row_key,
    row_struct,
    sanitize_text,
)
from basinframe.llm.hamming import find_hamming_edges
from basinframe.operators.components import connected_components
from basinframe.operators.skew import Lookup, lookup
from basinframe.runtime import materialize

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Fingerprint settings and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits set in over half of the shingles' XXH64 hashes.

        Words are split on ASCII whitespace with A-Z lowercased, and duplicate shingles count.
        A text shorter than a shingle is one shingle, and a text without words has fingerprint 0.
        """
        words = text.lower().split()
        bit_counts = np.zeros(64, np.int64)
        width = min(self.shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
            shifted = (
                words[i : i + _SHINGLES_PER_BATCH] for i in range(start, start + width)
            )
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
        )


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    The component id is the minimum id in the row's connected component of near-duplicates. Null and
    empty texts have fingerprint 0 and are matched normally, and long texts are read in full.
    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return _with_group_representative(docs, settings).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with all its columns.

    The row with the minimum id is kept. Ties are broken by text hash, and exact duplicates are
    reduced to one row.
    """
    grouped = _with_group_representative(docs, settings).filter(
        F.col("first").isNotNull()
    )
    is_representative = (
        F.col("first").dropFields("lacks_id").eqNullSafe(F.struct(*ROW_KEY))
    )
    key_stats = grouped.groupBy(*ROW_KEY).agg(
        F.max(is_representative).alias("stays"), F.count("*").alias("n")
    )
    duplicate_lookup = Lookup(
        key_stats.filter(~F.col("stays") | (F.col("n") > 1)).drop("n"),
        {"repeated": F.count_if("stays")},
    )
    needs_exact_dedup = duplicate_lookup.measured["repeated"] > 0
    flagged = duplicate_lookup.join(
        docs.select(*row_key(), row_struct(docs)),
        ROW_KEY,
        bounded=not needs_exact_dedup,
    )
    deduplicated = flagged.filter(F.col("stays").isNull())
    if needs_exact_dedup:
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("row.*")


def _with_group_representative(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Return row keys and fingerprints, with the group representative's key in ``first``.

    ``first`` is null for single-row groups.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            hashes = map(
                settings.fingerprint, chunk["text"].cast(pa.binary()).to_pylist()
            )
            yield chunk.select(ROW_KEY).append_column(
                "fingerprint", pa.array(hashes, pa.int64())
            )

    texts = limit_arrow_batch_size(docs).select(*row_key(), sanitize_text())
    schema = "doc_id long, digest long, fingerprint long"
    fingerprints = materialize(texts.mapInArrow(compute_fingerprints, schema))
    components = connected_components(
        find_hamming_edges(fingerprints, settings.max_distance)
    )
    with_components = lookup(
        fingerprints, components.withColumnRenamed("id", "fingerprint"), ["fingerprint"]
    )
    grouped = with_components.withColumn("lead", F.coalesce("lead", "fingerprint"))
    representative = F.min(
        F.struct(F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)
    )
    groups = grouped.groupBy("lead").agg(
        representative.alias("first"), F.count("*").alias("rows")
    )
    return lookup(grouped, groups.filter(F.col("rows") > 1).drop("rows"), ["lead"])

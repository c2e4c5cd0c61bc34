"""Store a tokenized corpus as Re-Pair grammars, with random-access reads.

A store is a directory of two Parquet tables. ``shards`` has one row per run of whole documents,
with their ids and lengths and the packed arrays of a ``Grammar``. ``parts`` has one row per task
that wrote shards, with its starting token offset. It is written last, so a store without it is
incomplete. Spark commits both, which makes task retries and speculative execution safe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basinframe.llm.batches import (
    to_bytes_and_offsets,
    split_batches,
    from_bytes_and_offsets,
    select_id_and_text,
)
from basinframe.llm.grammar import Grammar, compress, pack, unpack
from basinframe.llm.tokenizing import ID_TYPE, load_library_encoder
from basinframe.sources.files import literal_path

_ARRAY_FIELDS = ("left", "right", "expansion_lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    [
        *[
            (name, pa.int64())
            for name in ("offset", "n_tokens", "first_doc_id", "last_doc_id")
        ],
        *[(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_lengths")],
        ("n_terminals", pa.int64()),
        *[(name, pa.binary()) for name in _ARRAY_FIELDS],
    ]
)
# Rows are large and unique. Small row groups let readers split files and skip shards.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    eos_id: int = 0,
    shard_bytes: int = 1 << 20,
) -> None:
    """Encode every text, append ``eos_id``, and write a new store in ascending ``doc_id`` order.

    A shard holds about ``shard_bytes`` of text; a longer document produces a larger shard. Null
    and empty texts are stored as just the EOS token. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Empty input produces an empty store.
    Other columns are ignored. Writing to an existing store raises an error and leaves it unchanged.
    """
    spark = docs.sparkSession
    encoder = load_library_encoder(spark, tokenizer_path)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for chunk in split_batches(
            batches, max_bytes=shard_bytes, max_rows=shard_bytes
        ):
            data, doc_offsets = to_bytes_and_offsets(encoder.get()(chunk["text"]))
            doc_offsets = doc_offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), doc_offsets[1:], eos_id)
            grammar, doc_ids = compress(ids), chunk["doc_id"].to_pylist()
            shard = {
                "offset": shard_offset,
                "n_tokens": len(ids),
                "first_doc_id": next(
                    (doc_id for doc_id in doc_ids if doc_id is not None), None
                ),
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "doc_lengths": np.diff(doc_offsets) + 1,
                "n_terminals": grammar.n_terminals,
                **{name: pack(getattr(grammar, name)) for name in _ARRAY_FIELDS},
            }
            shard_offset += len(ids)
            yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)

    # Sort before encoding, because Spark evaluates a sort's input twice for range partitioning.
    sorted_docs = select_id_and_text(docs).orderBy("doc_id", F.xxhash64("text"))
    shards = sorted_docs.mapInArrow(to_shards, from_arrow_schema(_SHARD_SCHEMA))
    with_partition_id = shards.withColumn("part", F.spark_partition_id())
    with_partition_id.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    part_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_shards(
    spark: SparkSession, path: str, *, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    If ``between`` is set, only documents in that inclusive id range are read and decompressed.
    """

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _unpack_grammars(batches):
            indices = [
                index
                for index, doc_id in enumerate(shard["doc_ids"])
                if between is None
                or doc_id is not None
                and between[0] <= doc_id <= between[1]
            ]
            if not indices:
                continue
            doc_offsets = np.cumsum([0, *shard["doc_lengths"]])[
                indices[0] : indices[-1] + 2
            ]
            ids = grammar.expand(int(doc_offsets[0]), int(doc_offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [shard["doc_ids"][index] for index in indices], pa.int64()
                    ),
                    "start": shard["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": from_bytes_and_offsets(
                        ids.view(np.uint8),
                        (doc_offsets - doc_offsets[0]) * ID_TYPE.itemsize,
                    ),
                }
            )

    shards = _read_shards_with_offsets(spark, path)
    if between is not None:
        low, high = between
        shards = shards.where(
            (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
        )
    return shards.mapInArrow(
        to_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per shard."""

    def to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _unpack_grammars(batches):
            low = max(start - shard["start"], 0)
            high = min(stop - shard["start"], shard["n_tokens"])
            if low < high:
                ids = grammar.expand(low, high).tobytes()
                yield pa.record_batch({"start": [shard["start"] + low], "ids": [ids]})

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    shards = _read_shards_with_offsets(spark, path).where(overlaps)
    return shards.mapInArrow(to_slices, "start long, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    schema = from_arrow_schema(_SHARD_SCHEMA).add("part", "integer")
    return spark.read.schema(schema).parquet(literal_path(f"{path}/shards"))


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards with their global ``start`` offset.

    ``parts`` is only 12 bytes per write task, so it is broadcast.
    """
    parts = spark.read.schema("part int, part_start long").parquet(
        literal_path(f"{path}/parts")
    )
    shards = _read_shards(spark, path).join(F.broadcast(parts), "part")
    return shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _unpack_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for index in range(len(batch)):
            (shard,) = batch.slice(index, 1).to_pylist()
            yield shard, Grammar(
                shard["n_terminals"], *(unpack(shard[name]) for name in _ARRAY_FIELDS)
            )

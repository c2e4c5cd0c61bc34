"""Tokenize a corpus with caching, encoding each distinct word once rather than per occurrence.

Token ids are serialized as one binary value per document, of little-endian unsigned 32-bit
integers. Read them with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from basinframe.llm.batches import (
    PerWorker,
    to_bytes_and_offsets,
    split_batches,
    from_bytes_and_offsets,
    select_id_and_text,
)

ID_TYPE = np.dtype("<u4")
TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"
ENCODED_SCHEMA = f"{TOKEN_COUNT_SCHEMA}, ids binary"
Encoder = Callable[[pa.Array], pa.Array]

_MAX_VOCABULARY_BYTES = 64 << 20
_KEY_BYTES, _IDS_BYTES = 24, 40
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=_KEY_BYTES // 8, dtype=np.uint64) | 1
)
# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, checking that it is small enough to send to the executors."""
    if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


class SegmentEncoder:
    """Encodes texts in roughly word-sized segments, caching the token ids of recent segments.

    Texts are split only where the standard byte-level BPE pattern is guaranteed to split: before a
    space followed by a non-space, and between an ASCII letter and an ASCII non-letter.
    ``encode_segments`` still applies the pattern itself, so the ids match those of the full text.

    The cache is a fixed-size, direct-mapped hash table in which a segment and its ids fill one
    cache line. Segments too long to fit are re-encoded each time.
    """

    def __init__(self, encode_segments: Encoder, table_bits: int = 21) -> None:
        self._encode_segments = encode_segments
        self._shift = 64 - table_bits
        self._table = np.zeros((1 << table_bits, _KEY_BYTES + _IDS_BYTES), np.uint8)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes_and_offsets(texts)
        segment_offsets = _segment_bounds(data, text_offsets)
        segments = from_bytes_and_offsets(data, segment_offsets).dictionary_encode()
        ids, id_offsets = to_bytes_and_offsets(
            self._ids(segments.dictionary).take(segments.indices)
        )
        return from_bytes_and_offsets(
            ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        )

    def _ids(self, distinct_segments: pa.Array) -> pa.Array:
        keys = _pad_values(distinct_segments, _KEY_BYTES)
        slots = (keys.view(np.uint64) @ _HASH_MULTIPLIERS >> self._shift).view(np.int64)
        cached_keys, cached_ids = np.hsplit(
            self._table.take(slots, axis=0), [_KEY_BYTES]
        )
        is_miss = (cached_keys.view(np.uint64) != keys.view(np.uint64)).any(axis=1)
        new_ids = self._encode_segments(
            distinct_segments.filter(is_miss).cast(pa.string())
        )
        entries = np.hstack([keys[is_miss], _pad_values(new_ids, _IDS_BYTES)])
        is_cacheable = (entries[:, _KEY_BYTES - 1] < _KEY_BYTES) & (
            entries[:, -1] < _IDS_BYTES
        )
        unique_slots, first_indices = np.unique(
            slots[is_miss][is_cacheable], return_index=True
        )
        self._table[unique_slots] = entries[is_cacheable][first_indices]
        order = (
            np.where(is_miss, is_miss.cumsum(), len(new_ids) + (~is_miss).cumsum()) - 1
        )
        return pa.concat_arrays([new_ids, _unpad_values(cached_ids[~is_miss])]).take(
            order
        )


def _pad_values(values: pa.Array, width: int) -> np.ndarray:
    """Pad or truncate each value to a row of ``width`` bytes.

    The last byte stores the value's size, or ``width`` if it does not fit.
    """
    data, offsets = to_bytes_and_offsets(values)
    sizes = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= np.tri(width + 1, width, -1, np.uint8).take(sizes, axis=0)
    rows[:, -1] = sizes
    return rows


def _unpad_values(rows: np.ndarray) -> pa.Array:
    starts = np.arange(len(rows)) * rows.shape[1]
    offsets = np.append(np.column_stack([starts, starts + rows[:, -1]]), rows.size)
    return from_bytes_and_offsets(rows.ravel(), offsets).take(2 * np.arange(len(rows)))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking spaces followed by a non-space."""
    is_word_start = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    is_word_start[: len(next_bytes)] = (data[:-1] == ord(" ")) & (next_bytes > ord(" "))
    for lead_byte in _WHITESPACE_LEAD_BYTES:
        is_word_start[: len(next_bytes)] &= next_bytes != lead_byte
    return is_word_start


def _segment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = _word_start_mask(data)
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter & (data[1:] < ord("A"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_segments(segments: pa.Array) -> list[str]:
    """Concatenate segments into fewer strings, joining only where the pre-tokenizer will split."""
    data, offsets = to_bytes_and_offsets(segments)
    can_merge = (
        _word_start_mask(data)[offsets]
        & (np.diff(offsets, append=0) > 1)
        & (offsets > 0)
    )
    return (
        from_bytes_and_offsets(data, offsets[~can_merge]).cast(pa.string()).to_pylist()
    )


def load_library_encoder(
    spark: SparkSession, tokenizer_path: str
) -> PerWorker[Encoder]:
    """Load an encoder from a Hugging Face ``tokenizers`` file.

    It adds no special tokens, never truncates, and treats special token strings as ordinary text.
    """
    return PerWorker(spark, _build_library_encoder, read_vocabulary(tokenizer_path))


def _build_library_encoder(definition: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    if not _splits_like_byte_level_bpe(json.loads(definition)):
        return encode_full_texts

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_segments(texts: pa.Array) -> pa.Array:
        merged_segments = _concat_segments(texts)
        groups = [
            merged_segments[i : i + 16] for i in range(0, len(merged_segments), 16)
        ]
        encodings = tokenizer.encode_batch_fast(
            groups, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        offsets = np.searchsorted(
            np.cumsum(token_lengths[ids]), to_bytes_and_offsets(texts)[1], "right"
        )
        return from_bytes_and_offsets(ids.view(np.uint8), offsets * ID_TYPE.itemsize)

    return SegmentEncoder(encode_segments)


def _splits_like_byte_level_bpe(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: PerWorker[Encoder]
) -> Iterator[pa.RecordBatch]:
    """Encode ``select_id_and_text`` batches into small ``ENCODED_SCHEMA`` batches within a task."""
    for chunk in split_batches(batches):
        ids = encoder.get()(chunk["text"])
        counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": counts, "ids": ids}
        )


def encode_documents(
    docs: DataFrame, encoder: PerWorker[Encoder], *, keep_ids: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and optionally ``ids`` for every row. Does not shuffle."""
    schema = StructType.fromDDL(ENCODED_SCHEMA if keep_ids else TOKEN_COUNT_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            encoded.select(schema.names) for encoded in encode_batches(batches, encoder)
        )

    return select_id_and_text(docs).mapInArrow(encode, schema)

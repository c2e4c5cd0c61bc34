"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

A token sequence is the output of rank-based merging if and only if every adjacent pair is unchanged
when re-encoded in isolation (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA", 2024). A transducer can therefore propose token boundaries and prune a candidate when a pair
fails this check. Its deterministic form tracks all active candidates at once and emits their common
prefix. For a given vocabulary, the candidates converge after a bounded number of bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.llm.batches import (
    BoundedCache,
    PerWorker,
    to_bytes_and_offsets,
    split_batches,
    select_id_and_text,
)
from basinframe.llm.tokenizing import (
    ENCODED_SCHEMA,
    ID_TYPE,
    SegmentEncoder,
    encode_batches,
    encode_documents,
    read_vocabulary,
)

# Pre-tokenisation pattern. Merges are applied to each matched piece independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Well-formed multi-byte UTF-8 (Unicode, table 3-7): state, min byte, max byte, next state.
_UTF8_TRANSITION_RANGES = (
    ("ready", 0xC2, 0xDF, "one more"),
    ("ready", 0xE0, 0xE0, "after E0"),
    ("ready", 0xE1, 0xEC, "two more"),
    ("ready", 0xED, 0xED, "after ED"),
    ("ready", 0xEE, 0xEF, "two more"),
    ("ready", 0xF0, 0xF0, "after F0"),
    ("ready", 0xF1, 0xF3, "three more"),
    ("ready", 0xF4, 0xF4, "after F4"),
    ("after E0", 0xA0, 0xBF, "one more"),
    ("after ED", 0x80, 0x9F, "one more"),
    ("after F0", 0x90, 0xBF, "two more"),
    ("after F4", 0x80, 0x8F, "two more"),
    ("three more", 0x80, 0xBF, "two more"),
    ("two more", 0x80, 0xBF, "one more"),
    ("one more", 0x80, 0xBF, "ready"),
)
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, low, high, next_state in _UTF8_TRANSITION_RANGES
    for byte in range(low, high + 1)
}
_TOKENS_PER_FEED = 1024


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a base64 token and its rank, which is also its id."""
    fields = content.split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if sum(len(token) == 1 for token in ranks) < 256 or max(map(len, ranks)) > 255:
        raise ValueError(
            "Ranks must cover all single bytes, and no token may pass 255 bytes"
        )
    return ranks


class Transducer:
    """A deterministic BPE transducer whose transitions are built lazily.

    A state holds the pending bytes, each followed by the length of the final token if the piece
    ended at that byte. These lengths act as backpointers from every active candidate to the last
    emitted token. At most ``capacity`` transitions are cached.
    """

    def __init__(self, ranks: dict[bytes, int], capacity: int = 150_000) -> None:
        self._ranks = ranks
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._prefixes = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._may_follow = BoundedCache(self._stay_apart, capacity // 2)
        self.transitions = BoundedCache(self._determinise, capacity)

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece as packed token ids. A piece in the vocabulary is never split."""
        if piece in self._ids:
            return self._ids[piece]
        state = b""
        emitted = bytearray()
        transitions = self.transitions
        for pos in range(len(piece)):
            state, output = transitions[state + piece[pos : pos + 1]]
            emitted += output
        return bytes(emitted) + self._tokens_before(state, len(state) // 2)

    def _determinise(self, state_and_byte: bytes) -> tuple[bytes, bytes]:
        """Return the next state and the token ids that further input cannot change."""
        pending = state_and_byte[::2]
        token_lengths = state_and_byte[1::2]
        candidates = [
            start for start in range(len(pending)) if pending[start:] in self._prefixes
        ]
        for start in candidates:
            prev_token = (
                pending[start - token_lengths[start - 1] : start] if start else b""
            )
            if (
                pending[start:] in self._ranks
                and self._may_follow[prev_token, pending[start:]]
            ):
                break
        state = state_and_byte + bytes([len(pending) - start])
        ends = set(candidates)
        while len(ends) > 1:
            ends.remove(end := max(ends))
            ends.add(end - token_lengths[end - 1])
        (common_end,) = ends
        return state[2 * common_end :], self._tokens_before(state, common_end)

    def _tokens_before(self, state: bytes, end: int) -> bytes:
        ids = b""
        while end:
            start = end - state[2 * end - 1]
            ids = self._ids[state[2 * start : 2 * end : 2]] + ids
            end = start
        return ids

    def _stay_apart(self, pair: tuple[bytes, bytes]) -> bool:
        """Check whether re-encoding a token pair leaves it unchanged. The first may be empty."""
        parts = [bytes([byte]) for byte in b"".join(pair)]
        while merges := [
            (self._ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == [token for token in pair if token]


def decode_utf8_stream(blocks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 incrementally, buffering any incomplete character at the end of a block.

    A character has at most four bytes, so the state machine only scans a block's last three.
    Malformed bytes and an incomplete character at the end of the stream become U+FFFD.
    """
    pending = b""
    for block in blocks:
        data = pending + block
        state = "ready"
        char_start = 0
        for pos in range(max(len(data) - 3, 0), len(data)):
            if state == "ready" or (state, data[pos]) not in _UTF8_TRANSITIONS:
                state, char_start = "ready", pos
            state = _UTF8_TRANSITIONS.get((state, data[pos]), "ready")
        decode_end = len(data) if state == "ready" else char_start
        pending = data[decode_end:]
        yield data[:decode_end].decode(errors="replace")
    if pending:
        yield pending.decode(errors="replace")


def bpe_encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each row and return ``doc_id``, ``n_tokens`` and ``ids``, without special tokens.

    Null or empty text produces no ids, and long texts are not truncated. Duplicate rows and rows
    with null ids are encoded normally. Other columns are ignored, and empty input returns no rows.
    """
    encoder = PerWorker(
        docs.sparkSession, _build_transducer_encoder, read_vocabulary(ranks_path)
    )
    return encode_documents(docs, encoder)


def _build_transducer_encoder(content: bytes) -> SegmentEncoder:
    encode = Transducer(parse_ranks(content)).encode
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_segments(texts: pa.Array) -> pa.Array:
        pretokenized = map(pretokenize, texts.to_numpy(zero_copy_only=False))
        return pa.array(
            [b"".join(map(encode, map(str.encode, pieces))) for pieces in pretokenized],
            pa.binary(),
        )

    # The transducer has its own cache, so use half the default size for the segment table.
    return SegmentEncoder(encode_segments, table_bits=20)


def bpe_decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace the column ``text`` with the decoded ``ids``, and keep all other columns.

    Null ids decode to an empty string. Unknown ids and malformed UTF-8 decode to U+FFFD.
    """
    vocabulary = PerWorker(
        encoded.sparkSession, _tokens_by_id, read_vocabulary(ranks_path)
    )

    @F.arrow_udf("string")
    def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            (pa.record_batch({"ids": ids}) for ids in id_batches), "ids"
        ):
            yield _decode_token_ids(chunk["ids"], vocabulary.get())

    return encoded.withColumn("text", decode(F.coalesce("ids", F.lit(b""))))


def bpe_encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Fuse ``bpe_encode`` and ``bpe_decode`` to use one Python worker per task instead of two."""
    spark = docs.sparkSession
    content = read_vocabulary(ranks_path)
    encoder = PerWorker(spark, _build_transducer_encoder, content)
    vocabulary = PerWorker(spark, _tokens_by_id, content)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in encode_batches(batches, encoder):
            yield encoded.append_column(
                "text", _decode_token_ids(encoded["ids"], vocabulary.get())
            )

    return select_id_and_text(docs).mapInArrow(
        encode_and_decode, f"{ENCODED_SCHEMA}, text string"
    )


def _decode_token_ids(encoded: pa.Array, tokens: pa.Array) -> pa.Array:
    ids, doc_offsets = to_bytes_and_offsets(encoded)
    clamped_ids = np.minimum(ids.view(ID_TYPE), len(tokens) - 1)
    data, token_offsets = to_bytes_and_offsets(tokens.take(clamped_ids))
    texts, raw = [], data.tobytes()
    for start, end in pairwise((doc_offsets // ID_TYPE.itemsize).tolist()):
        block_offsets = [*token_offsets[start:end:_TOKENS_PER_FEED], token_offsets[end]]
        texts.append(
            "".join(decode_utf8_stream(raw[a:b] for a, b in pairwise(block_offsets)))
        )
    return pa.array(texts, pa.string())


def _tokens_by_id(content: bytes) -> pa.Array:
    """Return token bytes indexed by id, with a final fallback entry for out-of-range ids."""
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    unknown = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [tokens.get(rank, unknown) for rank in range(max(tokens) + 2)], pa.binary()
    )

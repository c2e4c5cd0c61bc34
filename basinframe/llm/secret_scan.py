"""Find and redact secrets.

Three base patterns flag anything that looks like a credential. In addition, runs of base64 and
hex are decoded and reported only if they parse as a private key or a signed token, so certificates,
public keys and encoded images are not flagged.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from basinframe.llm.batches import limit_arrow_batch_size, sanitize_text
from basinframe.llm.key_formats import is_signed_token, detect_private_key

# Maps each base kind to (regex, capture group, minimum length of that group).
BASE_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Matches every text that has a secret span. Arrow evaluates it without creating Python strings.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{24}|[\w+/-]{32}"""
_SIGNED_TOKEN_PATTERN = r"(?a)(?<![\w-])(?=(e[wy][\w-]{8,}+)\.([\w-]*+)\.([\w-]{32,}))"
# Encoded keys are wrapped by line breaks, by spaces, or by escaped breaks inside a string literal.
_LINE_WRAP_PATTERN = r"(?:\s|\\[rn])++"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """The location of a secret, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class _Encoding(NamedTuple):
    digit: str
    bits: int
    group: int
    decode: Callable[[str], bytes]


def _from_base64(digits: str) -> bytes:
    return base64.urlsafe_b64decode(digits + "A" * (-len(digits) % 4))[
        : len(digits) * 3 // 4
    ]


def _from_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


_ENCODINGS = (
    _Encoding("[A-Za-z0-9+/_-]", 6, 4, _from_base64),
    _Encoding("[0-9A-Fa-f]", 4, 2, _from_hex),
)


def find_secret_spans(text: str) -> list[Span]:
    """Return all secret spans sorted by start. On ties, base kinds come first, in listed order."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_KINDS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    for match in re.finditer(_SIGNED_TOKEN_PATTERN, text):
        if is_signed_token(*match.groups()):
            spans.append(Span("signed_token", match.start(), match.end(3)))
    for encoding in _ENCODINGS:
        spans.extend(_find_encoded_keys(text, encoding))
    return sorted(spans, key=lambda span: span.start)


def _find_encoded_keys(text: str, encoding: _Encoding) -> Iterator[Span]:
    """Yield spans of private keys that start at any long line of a wrapped block.

    Each key's parsed length determines where its span ends.
    """
    digit_pattern = rf"(?<!\\(?=[rn])){encoding.digit}"
    for block in re.finditer(
        rf"(?:{digit_pattern}){{32,}}+(?:{_LINE_WRAP_PATTERN}{encoding.digit}++)*+=*",
        text,
    ):
        lines = list(re.compile(f"(?:{digit_pattern})+").finditer(text, *block.span()))
        digits = "".join(line[0] for line in lines)
        decoded = [
            memoryview(encoding.decode(digits[alignment:]))
            for alignment in range(encoding.group)
        ]
        offset, pending_key = 0, None
        for line in lines:
            if not pending_key and len(line[0]) >= 32:
                alignment = offset % encoding.group
                if key := detect_private_key(
                    decoded[alignment][(offset - alignment) * encoding.bits // 8 :]
                ):
                    pending_key = (
                        key[0],
                        line.start(),
                        offset - (-8 * key[1] // encoding.bits),
                    )
            offset += len(line[0])
            if pending_key and offset >= pending_key[2]:
                (kind, start, end_offset), pending_key = pending_key, None
                end = (
                    block.end()
                    if end_offset == len(digits)
                    else line.end() - (offset - end_offset)
                )
                yield Span(kind, start, end)


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text if it may contain a secret, otherwise None."""
    for index, is_candidate in enumerate(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield texts[index].as_py() if is_candidate else None


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Spans of different kinds may overlap. Null and empty texts have none, and long texts are scanned
    in full. Duplicate rows and null ids pass through, other columns are ignored, and empty input
    returns no rows. Does not shuffle.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_secret_spans(text) if text else []
                for text in _prefilter_texts(texts)
            ],
            _SPANS_TYPE,
        )

    return limit_arrow_batch_size(docs).select(
        "doc_id", scan_batch(sanitize_text()).alias("spans")
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each run of overlapping secret spans in ``text`` with ``placeholder``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for span in find_secret_spans(text):
            if span.start >= cursor:
                parts.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        return placeholder.join([*parts, text[cursor:]]) if parts else None

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact_text(text) for text in _prefilter_texts(texts)],
            pa.string(),
        )

    return limit_arrow_batch_size(docs).withColumn(
        "text", F.coalesce(redact_batch(sanitize_text()), "text")
    )

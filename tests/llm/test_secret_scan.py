"""All keys, tokens and passwords here are synthetic test data, mostly built from filler bytes."""

import base64
import json
import re
import textwrap
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basinframe import llm
from basinframe.llm import jobs
from basinframe.llm.key_formats import detect_private_key
from basinframe.llm.secret_scan import find_secret_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def encode_der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


FILLER = bytes(range(100, 165))
VERSION = encode_der(2, b"\0")
NAME = encode_der(6, b"\x2a\x03")
RSA_KEY = encode_der(0x30, VERSION, *[encode_der(2, FILLER)] * 8)
PRIVATE_KEYS = {
    "rsa_private_key": RSA_KEY,
    "dsa_private_key": encode_der(0x30, VERSION, *[encode_der(2, FILLER)] * 5),
    "ec_private_key": encode_der(
        0x30, encode_der(2, b"\1"), encode_der(4, FILLER), encode_der(0xA0, NAME)
    ),
    "pkcs8_private_key": encode_der(
        0x30, VERSION, encode_der(0x30, NAME, encode_der(5)), encode_der(4, RSA_KEY)
    ),
    "encrypted_private_key": encode_der(
        0x30, encode_der(0x30, NAME, encode_der(0x30, NAME)), encode_der(4, FILLER)
    ),
    "pkcs12_bundle": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_der(0x30, NAME, encode_der(0xA0, encode_der(4, FILLER))),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(FILLER, FILLER),
    "pgp_private_key": b"\x94\x47\x04\0\0\0\0\x16"
    + FILLER
    + b"\xcd\x02me\xc2\x41"
    + FILLER,
}
NON_PRIVATE_KEYS = {
    "public key": encode_der(
        0x30, encode_der(0x30, NAME, encode_der(5)), encode_der(3, FILLER)
    ),
    "certificate": encode_der(
        0x30,
        encode_der(0x30, VERSION, NAME),
        encode_der(0x30, NAME),
        encode_der(3, FILLER),
    ),
    "cut off": RSA_KEY[:-9],
    "wrong inner length": RSA_KEY[:8] + b"\x40" + RSA_KEY[9:],
    "cut-off OpenSSH key": PRIVATE_KEYS["openssh_private_key"][:-9],
    "image": b"\x89PNG" + FILLER * 3,
}


def reference_base_spans(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


def make_jwt(header, signature_bytes):
    parts = [
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        (FILLER * 4)[:signature_bytes],
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
@pytest.mark.parametrize("wrap", ["", "\n", "\r\n  ", "\\n"])
@pytest.mark.parametrize("encode", [base64.b64encode, base64.b16encode])
def test_private_key_span_matches_length_fields(kind, wrap, encode):
    body = wrap.join(textwrap.wrap(encode(PRIVATE_KEYS[kind]).decode(), 64))
    prefix = f"é😀 {'X' * 33} {wrap}"
    text = f"{prefix}{body}{wrap} and more words"
    key_span = kind, len(prefix), len(prefix + body)
    assert_rows(find_secret_spans(text), [*reference_base_spans(text), key_span])


@pytest.mark.parametrize("name", NON_PRIVATE_KEYS)
def test_ignores_encoded_data_without_valid_private_key(name):
    assert find_secret_spans(base64.encodebytes(NON_PRIVATE_KEYS[name]).decode()) == []


@pytest.mark.parametrize(
    "content, kinds", [(RSA_KEY, ["rsa_private_key"]), (RSA_KEY[:-9], [])]
)
def test_detects_base64_encoded_pem_only_if_key_is_valid(content, kinds):
    label = b"RSA PRIVATE KEY-----\n"
    pem = b"-----BEGIN " + label + base64.encodebytes(content) + b"-----END " + label
    encoded = base64.b64encode(pem).decode()
    assert find_secret_spans(f"key-data: {encoded}") == [
        (kind, 10, 10 + len(encoded)) for kind in kinds
    ]


def test_jwt_signature_length_must_match_header_algorithm():
    for token in [
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ]:
        assert find_secret_spans(f"Bearer {token}.") == [
            ("signed_token", 7, 7 + len(token))
        ]
    for header, size in [
        ({"alg": "HS256"}, 40),
        ({"alg": "none"}, 32),
        ({"typ": "JWT"}, 32),
    ]:
        assert find_secret_spans(make_jwt(header, size)) == []


@settings(max_examples=300)
@given(
    st.sampled_from([b"", b"\x30", b"\x94", b"\xc5", b"openssh-key-v1\0"]), st.binary()
)
def test_key_parsers_handle_arbitrary_bytes(magic, payload):
    key = detect_private_key(memoryview(magic + payload))
    assert key is None or key[1] <= len(magic + payload)


def test_secret_report_matches_reference_patterns(spark, tmp_path, data_dir):
    edge_cases = [
        "token=token = abcdefg",
        "😀 API_KEY': 'abcde1' apikey:abcde PaſSword=abcdefg to\u212aen=abcdefg",
        f"secret = AKIA{'0' * 24} AKIA{'X' * 15} {'a' * 23} {'f' * 24}",
    ]
    rows = (
        read_stored_rows(data_dir, "documents", "doc_id", "text")
        + EDGE_CASE_ROWS
        + list(enumerate(edge_cases))
    )
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = reference_base_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_rows(jobs.secret_report(spark, str(tmp_path)), expected)


def test_redaction_replaces_only_secrets(spark):
    key = base64.encodebytes(RSA_KEY).decode()
    long_text = generate_text(1, 40_000)
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (60, f"token={'a' * 30} b\n{key}c"),
            (61, f"{long_text} {key}"),
        ],
    )
    redacted = llm.redact_secrets(docs, "#")
    assert redacted.columns == docs.columns
    redacted_edge_cases = [
        (doc_id, "#" if text == "a" * 3000 else text) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [*redacted_edge_cases, (60, "# b\n#\nc"), (61, f"{long_text} #\n")]
    assert_rows(redacted.select("doc_id", "text"), expected)
    assert llm.find_secrets(make_documents(spark, [])).isEmpty()

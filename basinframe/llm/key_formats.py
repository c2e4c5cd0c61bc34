"""Detect private keys and signed tokens by parsing their structure, not by surface patterns."""

from __future__ import annotations

import base64
import json
import re

# DER tags used in keys, mapped to one-letter codes for the patterns below.
_DER_TAGS = {0x02: "i", 0x03: "b", 0x04: "s", 0x05: "n", 0x06: "o", 0x30: "q"}
# Private key structures: i integer, s octet string, o object identifier, q(...) sequence, and
# x any other tag. Certificates and public keys match none of these patterns.
_DER_KEY_PATTERNS = {
    "rsa_private_key": r"q\(i{9}(q\(.*\))?\)",
    "dsa_private_key": r"q\(i{6}\)",
    "ec_private_key": r"q\(is(x\(.*\))?\)",
    "pkcs8_private_key": r"q\(iq\(o.*\)s(x.*)?\)",
    "encrypted_private_key": r"q\(q\(oq\(.+\)\)s\)",
    "pkcs12_bundle": r"q\(iq\(ox\(s\)\)(q\(.*\))?\)",
}
_MAX_NESTING_DEPTH = 16
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PEM_FILE_PATTERN = (
    rb"-----BEGIN [A-Z ]++-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]++-----\r?\n?"
)
# OpenPGP public-key algorithms: RSA, ElGamal, DSA, ECDH, ECDSA, and the Edwards curves.
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}
# Sizes in bytes for token algorithms with fixed-size signatures. RSA signatures take 128 or more.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the kind and size of the private key at the start of ``data``, or None."""
    try:
        return (
            _detect_der_key(data)
            or _detect_openssh_key(data)
            or _detect_pgp_key(data)
            or _detect_pem_file(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check for a base64url JSON header, payload and signature sized for the header's algorithm."""
    try:
        fields = json.loads(_decode_base64url(header))
        _ = _decode_base64url(payload)
        sig_bytes = _decode_base64url(signature)
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else ""
    if re.fullmatch("[RP]S(256|384|512)", algorithm):
        return len(sig_bytes) >= 128
    return len(sig_bytes) in _SIGNATURE_BYTES.get(algorithm, ())


def _decode_base64url(part: str) -> bytes:
    return base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))


def _detect_pem_file(data: memoryview) -> tuple[str, int] | None:
    """Detect a full PEM key file that was itself encoded, as in cluster and build configs."""
    pem_match = re.match(_PEM_FILE_PATTERN, data)
    key = pem_match and detect_private_key(memoryview(base64.b64decode(pem_match[1])))
    return key and (key[0], pem_match.end())


def _detect_der_key(data: memoryview) -> tuple[str, int] | None:
    if data[0] != 0x30:
        return None
    structure, size = _parse_der_element(data, 0)
    return next(
        (
            (k, size)
            for k, pattern in _DER_KEY_PATTERNS.items()
            if re.fullmatch(pattern, structure)
        ),
        None,
    )


def _parse_der_element(data: memoryview, depth: int) -> tuple[str, int]:
    """Return a DER element's tag structure and size. Its children must fill it exactly."""
    tag, start, size = data[0], 2, data[1]
    if size >= 0x80:
        start += size & 0x7F
        size = int.from_bytes(data[2:start])
    end = start + size
    if data[1] == 0x80 or end > len(data) or depth > _MAX_NESTING_DEPTH:
        raise ValueError("The lengths do not nest")
    tag_code, children = _DER_TAGS.get(tag, "x"), []
    if not tag & 0x20:
        return tag_code, end
    while start < end:
        child, size = _parse_der_element(data[start:end], depth + 1)
        children.append(child)
        start += size
    return f"{tag_code}({''.join(children)})", end


def _detect_openssh_key(data: memoryview) -> tuple[str, int] | None:
    """Detect an OpenSSH key: cipher, KDF, KDF options, key count, public keys, private section."""
    if data[: len(_OPENSSH_MAGIC)] != _OPENSSH_MAGIC:
        return None

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A string runs past the end")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return "openssh_private_key", skip_strings(
        offset + 4, int.from_bytes(data[offset : offset + 4]) + 1
    )


def _detect_pgp_key(data: memoryview) -> tuple[str, int] | None:
    """Detect a secret-key packet, then complete signature (2), subkey (7), user id (13) packets."""
    tags, end = [], 0
    while end + 6 < len(data) and data[end] & 0x80:
        tag, header_size, body_size = _parse_pgp_packet_header(data[end : end + 6])
        if end + header_size + body_size > len(data) or tag not in (
            (2, 7, 13) if tags else (5,)
        ):
            break
        if not tags and (
            data[header_size] not in (4, 5, 6)
            or data[header_size + 5] not in _PGP_ALGORITHMS
        ):
            break
        tags.append(tag)
        end += header_size + body_size
    return ("pgp_private_key", end) if 2 in tags else None


def _parse_pgp_packet_header(header: memoryview) -> tuple[int, int, int]:
    """Return the tag, header size and body size of an old- or new-format packet."""
    if not header[0] & 0x40:
        header_size = 1 + (1 << (header[0] & 3))
        return header[0] >> 2 & 0x0F, header_size, int.from_bytes(header[1:header_size])
    if header[1] < 192:
        return header[0] & 0x3F, 2, header[1]
    if header[1] < 224:
        return header[0] & 0x3F, 3, (header[1] - 192 << 8) + header[2] + 192
    return header[0] & 0x3F, 6, int.from_bytes(header[2:6])

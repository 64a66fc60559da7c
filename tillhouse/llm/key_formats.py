"""Detect private keys and tokens by validating their binary structure.

Every length field must match the actual data, so random bytes almost never pass. Public keys and certificates are also
well formed, but they aren't secrets and aren't reported.
"""

from __future__ import annotations

import base64
import json
import re

# The DER tags in the outer sequence of each private key format. 02: integer, 04: octet string, 30: sequence.
DER_KEY_PATTERNS = {
    "rsa_key": rb"\x02{9}\x30?",
    "dsa_key": rb"\x02{6}",
    "ec_key": rb"\x02\x04\xa0?\xa1?",
    "pkcs8_key": rb"\x02\x30\x04\xa0?\x81?",
}
# DER-encoded OID prefixes for PKCS #5 and PKCS #12 ciphers, and for PKCS #7 content types.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
PKCS7_OID_PREFIX = bytes.fromhex("2a864886f70d0107")
OPENSSH_MAGIC = b"openssh-key-v1\0"
PGP_SECRET_KEY_TAG = 5

# Valid signature lengths, in bytes, for each JWT signing algorithm.
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025, 64)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding."""
    unpadded = text.rstrip("=")
    return base64.b64decode(
        unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
    )


def detect_key_format(content: bytes) -> str | None:
    """Return the private key format of `content`, or None if it isn't recognised."""
    try:
        if content.startswith(OPENSSH_MAGIC):
            return _detect_openssh_format(content.removeprefix(OPENSSH_MAGIC))
        return (
            _detect_der_format(content)
            if content.startswith(b"\x30")
            else _detect_pgp_format(content)
        )
    except (ValueError, IndexError):
        return None


def detect_token_type(token: str) -> str | None:
    """Return 'signed_token' (JWS) or 'encrypted_token' (JWE) if the header parses and the other segments match it."""
    try:
        header, *segments = map(from_base64, token.split("."))
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict) or not isinstance(fields.get("alg"), str):
        return None
    if len(segments) == 2 and len(segments[1]) in SIGNATURE_BYTES.get(
        fields["alg"], ()
    ):
        return "signed_token"
    if (
        len(segments) == 4
        and "enc" in fields
        and len(segments[1]) in (12, 16)
        and len(segments[3]) in (16, 24, 32)
    ):
        return "encrypted_token"
    return None


def _read_bytes(content: bytes, offset: int, length: int) -> tuple[bytes, int]:
    if offset + length > len(content):
        raise ValueError("A length reaches past the end.")
    return content[offset : offset + length], offset + length


def _read_int(content: bytes, offset: int, length: int) -> tuple[int, int]:
    raw_bytes, offset = _read_bytes(content, offset, length)
    return int.from_bytes(raw_bytes), offset


def _parse_der_items(content: bytes) -> tuple[bytes, list[bytes]]:
    """Return the tags and values of consecutive DER items, which must span `content` exactly."""
    tags, values, offset = bytearray(), [], 0
    while offset < len(content):
        (tag, length), offset = _read_bytes(content, offset, 2)
        if length >= 0x80:
            length, offset = _read_int(content, offset, length - 0x80)
        value, offset = _read_bytes(content, offset, length)
        tags.append(tag)
        values.append(value)
    return bytes(tags), values


def _parse_algorithm_oid(content: bytes) -> bytes:
    tags, values = _parse_der_items(content)
    if not tags.startswith(b"\x06"):
        raise ValueError("An object identifier is missing.")
    return values[0]


def _detect_der_format(content: bytes) -> str | None:
    _, (body,) = _parse_der_items(content)
    tags, values = _parse_der_items(body)
    if tags == b"\x30\x04":
        return (
            "encrypted_key"
            if _parse_algorithm_oid(values[0]).startswith(PBE_OID_PREFIXES)
            else None
        )
    if tags.startswith(b"\x02\x30") and values[0] == b"\x03":
        return (
            "key_store"
            if _parse_algorithm_oid(values[1]).startswith(PKCS7_OID_PREFIX)
            else None
        )
    key_format = next(
        (
            name
            for name, pattern in DER_KEY_PATTERNS.items()
            if re.fullmatch(pattern, tags)
        ),
        None,
    )
    if key_format == "pkcs8_key" and not (
        _parse_algorithm_oid(values[1]) and len(_parse_der_items(values[2])[0]) == 1
    ):
        return None
    return (
        key_format
        if values[0] in (b"\x00", b"\x01") and max(map(len, values)) >= 16
        else None
    )


def _detect_openssh_format(content: bytes) -> str | None:
    """Check for three cipher and KDF strings, a key count, the public keys and a block-aligned private section."""
    offset = 0
    for _ in range(3):
        length, offset = _read_int(content, offset, 4)
        offset += length
    num_keys, offset = _read_int(content, offset, 4)
    for _ in range(num_keys + 1):
        length, offset = _read_int(content, offset, 4)
        offset += length
    return (
        "openssh_key"
        if num_keys and length and length % 8 == 0 and offset == len(content)
        else None
    )


def _detect_pgp_format(content: bytes) -> str | None:
    """Check for a secret key packet of a known version, followed only by complete packets."""
    tag, body, offset = _read_pgp_packet(content, 0)
    if tag != PGP_SECRET_KEY_TAG or len(body) < 40 or body[0] not in (4, 5, 6):
        return None
    while offset < len(content):
        *_, offset = _read_pgp_packet(content, offset)
    return "pgp_key"


def _read_pgp_packet(content: bytes, offset: int) -> tuple[int, bytes, int]:
    tag_byte = content[offset]
    length_byte = content[offset + 1]
    if tag_byte < 0x80:
        raise ValueError("No packet starts here.")
    if tag_byte < 0xC0:
        length, offset = _read_int(content, offset + 1, 1 << (tag_byte & 3))
        return tag_byte >> 2 & 15, *_read_bytes(content, offset, length)
    if length_byte < 192:
        length, offset = length_byte, offset + 2
    elif length_byte < 224:
        length = (length_byte - 192) * 256 + content[offset + 2] + 192
        offset = offset + 3
    else:
        length, offset = _read_int(content, offset + 2, 4)
    return tag_byte & 63, *_read_bytes(content, offset, length)

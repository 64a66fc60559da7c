"""All keys, tokens and passwords here are synthetic: random bytes in the expected format."""

import base64
import json
import random
import re
import struct
import textwrap
import time

import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillhouse.llm.secret_scan import (
    PLAINTEXT_PATTERNS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)

random_bytes = random.Random(4).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_algorithm_id(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def string(content):
    return struct.pack(">I", len(content)) + content


def b64(content):
    return base64.b64encode(content).decode()


def encode_pem(label, content, line_break="\n"):
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(content), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, *parts):
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return b".".join(encoded).decode().replace("=", "")


RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, random_bytes(10)),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_algorithm_id("2b6570"),
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30, encode_algorithm_id("2a864886f70d01050d"), encode_der(4, random_bytes(96))
    ),
    "key_store": encode_der(
        0x30,
        encode_der(2, b"\3"),
        encode_algorithm_id("2a864886f70d010701"),
        encode_der(0x30, random_bytes(50)),
    ),
    "openssh_key": b"".join(
        [
            b"openssh-key-v1\0",
            string(b"none") * 2,
            string(b""),
            b"\0\0\0\1",
            string(random_bytes(51)),
            string(random_bytes(64)),
        ]
    ),
    "pgp_key": b"\x95\x00\x60\x04" + random_bytes(95) + b"\xcd\x04name",
}
PUBLIC_KEY = encode_der(
    0x30, encode_algorithm_id("2a864886f70d010101"), encode_der(3, random_bytes(140))
)


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PLAINTEXT_PATTERNS
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_in_all_encodings_and_rejects_invalid_lengths(kind):
    key = KEYS[kind]
    wrapped = "\n".join(textwrap.wrap(b64(key), 76))
    pem = encode_pem("PRIVATE KEY", key)
    escaped_pem = pem.replace("\n", "\\n")
    base64_pem = b64(pem.encode())
    for secret in (
        b64(key),
        wrapped,
        key.hex(),
        key.hex(":").upper(),
        pem,
        escaped_pem,
        base64_pem,
    ):
        assert find_validated_secrets(f"😀 key={secret} and more") == [(kind, secret)]
    for malformed_key in (key[:-3], key + b"\0\0\0"):
        assert (
            find_validated_secrets(
                f"-----BEGIN PRIVATE KEY-----\n{b64(malformed_key)}\n-----END PRIVATE KEY-----"
            )
            == []
        )


def test_detects_pgp_armor_with_headers_and_checksum():
    label = "PGP PRIVATE KEY BLOCK"
    block = f"-----BEGIN {label}-----\nComment: made up\n\n{b64(KEYS['pgp_key'])}\n=AAAA\n-----END {label}-----"
    assert find_validated_secrets(block) == [("pgp_key", block)]


def test_jwt_requires_valid_header_and_signature_length():
    signed_token = make_jwt({"alg": "HS256"}, b'{"sub":"1"}', random_bytes(32))
    encrypted_token = make_jwt(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        random_bytes(12),
        random_bytes(30),
        random_bytes(16),
    )
    assert find_validated_secrets(
        f"Bearer {signed_token}.So.on {encrypted_token}."
    ) == [("signed_token", signed_token), ("encrypted_token", encrypted_token)]
    for header, signature_length in (
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 0),
        ({"typ": "JWT"}, 32),
        ({"alg": []}, 32),
    ):
        assert (
            find_validated_secrets(
                make_jwt(header, b"{}", random_bytes(signature_length))
            )
            == []
        )


def test_ignores_public_keys_and_random_data():
    assert find_validated_secrets(encode_pem("PUBLIC KEY", PUBLIC_KEY)) == []
    assert not any(
        find_validated_secrets(
            f"{b64(random_bytes(size % 300))} {random_bytes(48).hex()}"
        )
        for size in range(5000)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "A",
        "a0",
        "ey",
        "eyJhbGciOiJIUzI1.",
        "-----BEGIN A-----a: ",
        "token=",
        "ab:",
        "A" * 64 + "\n",
    ],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(unit * (600_000 // len(unit)))
    assert time.process_time() - start_time < 10


def test_plaintext_secrets_match_reference_regexes(spark):
    def find_expected_spans(text):
        assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        spans = [
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ]
        spans += [
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ]
        spans += [
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ]
        return sorted(spans, key=lambda span: span[1])

    rng = random.Random(5)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(600)]
    texts.append(generate_text(1, 150_000) + " password = 'made-up'")
    rows = scan_secrets(documents(spark, list(enumerate(texts)))).collect()
    assert {row.doc_id: list(map(tuple, row.secrets)) for row in rows} == dict(
        enumerate(map(find_expected_spans, texts))
    )


def test_scan_and_redaction_handle_edge_cases(spark):
    text_with_secrets = f"é token={'a1' * 20} and {encode_pem('RSA PRIVATE KEY', RSA)}."
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, text_with_secrets), (1, text_with_secrets), (None, None), (3, "")],
        )
    )
    scanned_df = scan_secrets(docs_df.selectExpr("*", "0 AS secrets"))
    assert scanned_df.columns == [*docs_df.columns, "secrets"]
    redacted_texts = [
        row[0] for row in scanned_df.select(redact_secrets("text", "secrets")).collect()
    ]
    assert redacted_texts == ["é [SECRET] and [SECRET]."] * 2 + [""] * 2
    assert scan_secrets(docs_df.limit(0)).isEmpty()

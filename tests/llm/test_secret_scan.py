"""Tests for secret scanning. All keys, tokens and passwords are fake: random bytes in a valid format."""

from __future__ import annotations

import base64
import json
import tracemalloc
from random import Random

import pytest

from cytolake.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows
from tests.support import collect_sorted_tuples


def random_bytes(size):
    return Random(size).randbytes(size)


def encode_der(tag, *contents):
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY", header=""):
    return f"-----BEGIN {label}-----\n{header}{base64.encodebytes(data).decode()}-----END {label}-----"


def web_token(header, *parts):
    segments = (json.dumps(header).encode(), *parts)
    return ".".join(
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in segments
    )


PKCS1_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, random_bytes(128 + i)) for i in range(8)),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
    encode_der(4, encode_der(4, random_bytes(32))),
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
ENCRYPTED_PKCS8_KEY = encode_der(
    0x30,
    encode_der(
        0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
    ),
    encode_der(4, random_bytes(64)),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(random_bytes(51), random_bytes(136))
)
SIGNED_JWT = web_token({"alg": "HS256"}, b'{"sub":"nobody"}', random_bytes(32))
ENCRYPTED_PEM_HEADER = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
VALID_SECRETS = [
    (encode_pem(PKCS1_KEY, "RSA PRIVATE KEY"), "private_key", "pkcs1"),
    (encode_pem(PKCS8_KEY), "private_key", "pkcs8"),
    (encode_pem(EC_KEY).replace("\n", "\\n"), "private_key", "sec1"),
    (encode_pem(ENCRYPTED_PKCS8_KEY), "private_key", "pkcs8-encrypted"),
    (encode_pem(OPENSSH_KEY), "private_key", "openssh"),
    (
        encode_pem(random_bytes(96), header=ENCRYPTED_PEM_HEADER),
        "private_key",
        "pem-encrypted",
    ),
    (b64(PKCS1_KEY), "private_key", "base64/pkcs1"),
    (EC_KEY.hex().upper(), "private_key", "hex/sec1"),
    (b64(encode_pem(PKCS1_KEY).encode()), "private_key", "base64/pkcs1"),
    (SIGNED_JWT, "web_token", "HS256"),
    (b64(SIGNED_JWT.encode()), "web_token", "base64/HS256"),
    (
        web_token(
            {"alg": "dir", "enc": "A256GCM"},
            b"",
            random_bytes(12),
            random_bytes(9),
            random_bytes(16),
        ),
        "web_token",
        "jwe",
    ),
]
INVALID_SECRETS = [
    encode_pem(random_bytes(300)),
    encode_pem(PKCS1_KEY[:-1]),
    encode_pem(PKCS1_KEY + b"\0"),
    encode_pem(PKCS1_KEY.replace(b"\x02\x82\x00\x83", b"\x02\x82\x00\x84")),
    encode_pem(OPENSSH_KEY[:-3]),
    encode_pem(
        encode_der(0x30, encode_der(2, random_bytes(256)), encode_der(2, b"\1\0\1")),
        "RSA PUBLIC KEY",
    ),
    "-----BEGIN PRIVATE KEY-----\nyour kéy here\n-----END PRIVATE KEY-----",
    b64(b"an ordinary sentence that somebody chose to encode"),
    web_token({"alg": "HS256"}, b"{}", random_bytes(31)),
    web_token({"alg": "none"}, b"{}", b""),
    web_token({"alg": ["HS256"]}, b"{}", random_bytes(32)),
    "eyewitnesses.example.org and basic knowledge",
]


@pytest.mark.parametrize(
    ("secret", "kind", "form"), VALID_SECRETS, ids=[form for *_, form in VALID_SECRETS]
)
def test_detects_structurally_valid_secrets(secret, kind, form):
    assert find_secrets(f"😀 see {secret}. Then") == [(kind, 6, 6 + len(secret), form)]


@pytest.mark.parametrize("text", INVALID_SECRETS, ids=range(len(INVALID_SECRETS)))
def test_ignores_candidates_that_fail_structural_validation(text):
    assert [
        secret for secret in find_secrets(text) if secret.kind not in PATTERN_KINDS
    ] == []


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('é API_KEY" : "0123456789abcdef"', [("assign", 2, 30), ("hex", 14, 30)]),
        ("passwd=elevenchars secret=twelve_chars", [("assign", 19, 38)]),
        ("token=secret =abcdefghijklmnop", []),
        ("to\u212aen=abcdefghijklmnop token\t=abcdefghijklmnop", []),
        ("AKIA0123456789XYZ xAKIA0123456789WXYZx", [("access", 19, 37)]),
        ("0123456789abcde 0123456789ABCDEF", []),
        (f"Authorization: Basic {b64(b'nobody:nothing')}", [("login", 21, 41)]),
    ],
)
def test_pattern_boundary_cases(text, spans):
    assert [secret[:3] for secret in find_secrets(text)] == spans


def test_assignment_span_includes_keyword_but_min_length_applies_to_value():
    text = "😀 db_password = 'made-up-value' password = elevenchars"
    assert [text[secret.start : secret.end] for secret in find_secrets(text)] == [
        "password = 'made-up-value"
    ]


def test_scan_secrets_matches_find_secrets(strained):
    texts = [
        *(secret for secret, *_ in VALID_SECRETS),
        *INVALID_SECRETS,
        "PASSWORD:abcdefghijkl",
        "AKIA" + "Z" * 14,
    ]
    texts += [
        f"basic {b64(b'nobody:x')}",
        "word " * 200_000 + SIGNED_JWT,
        "ey" * 200_000,
        "-----BEGIN A-----" * 20_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    scanned_df = scan_secrets(
        create_documents_df(strained, rows).withColumnRenamed("key", "secrets")
    )
    assert collect_sorted_tuples(scanned_df, "doc_id", "secrets") == sort_rows(
        (doc_id, find_secrets(text or "")) for doc_id, text in rows
    )
    assert collect_sorted_tuples(scan_secrets(create_documents_df(strained, []))) == []


@pytest.mark.parametrize("line_break", ["\n", "\r\n    "])
@pytest.mark.parametrize("width", [40, 64, 76])
def test_detects_line_wrapped_key(width, line_break):
    for encoded in (
        b64(PKCS1_KEY),
        PKCS1_KEY.hex().upper(),
        b64(encode_pem(PKCS1_KEY).encode()),
    ):
        (unwrapped_match,) = find_secrets(encoded)
        wrapped = line_break.join(
            encoded[offset : offset + width] for offset in range(0, len(encoded), width)
        )
        assert find_secrets(f"key: |\n{wrapped}\n\nnext") == [
            unwrapped_match._replace(start=7, end=7 + len(wrapped))
        ]


def test_wrapped_key_span_excludes_word_on_next_line():
    encoded = PKCS1_KEY.hex().upper()
    wrapped = f"{encoded[:64]}\n{encoded[64:]}"
    assert [secret[:3] for secret in find_secrets(f"{wrapped}\nThanks")] == [
        ("private_key", 0, len(wrapped))
    ]


def test_unterminated_pem_block_uses_bounded_memory():
    text = "-----BEGIN PRIVATE KEY-----\n" + "well-known words " * 100_000
    tracemalloc.start()
    try:
        assert find_secrets(text) == []
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()

"""Detect credentials in documents: three kinds by regex, and three more by decoding and validating their structure."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.key_formats import (
    decode_base64,
    detect_basic_auth_format,
    detect_private_key_format,
    detect_token_format,
)

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "private_key", "web_token", "login")
# Maximum number of nested base64 or hex layers to decode. Configuration stores often re-encode secrets.
MAX_ENCODING_DEPTH = 2

# Maps each kind to a regex, whose full match is the reported span, and the minimum length of its capture group.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
# Line breaks in a PEM block may be JSON-escaped, and an encrypted block starts with header lines.
_PEM_BLOCK_PATTERN = (
    r"-----BEGIN [A-Z0-9 ]+-----((?:[^-]++|-(?!-))*+)-----END [A-Z0-9 ]+-----"
)
_LINE_BREAK_PATTERN = r"\\[rn]|\s"
_CIPHER_HEADER_PATTERN = r"Proc-Type: 4,ENCRYPTED\s+DEK-Info: [\w-]+,[0-9A-Fa-f]+\s"
_WEB_TOKEN_PATTERN = r"(?:ey|ew)[\w-]{10,}(?:\.[\w-]*){2,}"
_BASIC_AUTH_PATTERN = r"(?i:basic) +([A-Za-z0-9+/]{8,}={0,2})"
_ENCODED_RUN_PATTERN = r"[A-Za-z0-9+/_-]{40,}={0,2}"
# Encoders wrap their output into fixed-width lines and a shorter last line, and configuration files indent them.
_MULTILINE_ENCODED_PATTERN = r"(?<![\w+/-])([\w+/-]{40,}+(?:\r?\n[ \t]*+[\w+/-]{40,}+)*+={0,2})(?:\r?\n[ \t]*+[\w+/-]++={0,2})?"
# Every detectable secret contains one of these patterns, so texts with no match can be skipped in Arrow.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _ in _PATTERNS.values()),
        "-----BEGIN ",
        _WEB_TOKEN_PATTERN,
        _BASIC_AUTH_PATTERN,
        _ENCODED_RUN_PATTERN,
    ]
)
_SECRET_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "format": pa.string()}
)


class Secret(NamedTuple):
    """A secret's span in code points, with an exclusive end. ``format`` names the format it was validated against."""

    kind: str
    start: int
    end: int
    format: str | None = None


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: structs of ``kind``, ``start``, ``end`` and ``format``, sorted by start, then by kind in this order.

    - ``assign``: a value of 12 or more characters assigned to a password, secret, token or API key,
      with the span starting at that keyword;
    - ``access``: an AWS access key id, ``AKIA`` followed by 14 or more uppercase letters and digits;
    - ``hex``: 16 or more lowercase hexadecimal digits;
    - ``private_key``: a PEM block, or base64 or hex on one or more lines, that decodes to a complete private key;
    - ``web_token``: a JWT whose header names an algorithm and whose signature size matches that algorithm;
    - ``login``: HTTP Basic credentials that decode to a username and password.

    Spans of the same kind never overlap; spans of different kinds may. The last three kinds are also detected
    inside nested base64 or hex, and are never reported on a regex match alone. A null or empty text has
    no secrets. Does not shuffle.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        secrets_per_row = [
            find_secrets(texts[index].as_py()) if is_candidate else []
            for index, is_candidate in enumerate(candidate_mask)
        ]
        return pa.array(secrets_per_row, pa.list_(_SECRET_TYPE))

    scan_udf = F.arrow_udf(
        scan_batch, "array<struct<kind:string,start:bigint,end:bigint,format:string>>"
    )
    return docs.withColumn("secrets", scan_udf("text"))


def find_secrets(text: str) -> list[Secret]:
    """Return the secrets in a single text. See ``scan_secrets`` for the kinds and sort order."""
    pattern_matches = (
        Secret(kind, *match.span())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )
    secrets = []
    last_end_by_kind = dict.fromkeys(SECRET_KINDS, 0)
    candidates = [*pattern_matches, *_find_validated_secrets(text, MAX_ENCODING_DEPTH)]
    for secret in sorted(
        candidates,
        key=lambda candidate: (
            candidate.start,
            SECRET_KINDS.index(candidate.kind),
            -candidate.end,
        ),
    ):
        if secret.start >= last_end_by_kind[secret.kind]:
            secrets.append(secret)
            last_end_by_kind[secret.kind] = secret.end
    return secrets


def _find_validated_secrets(text: str, remaining_depth: int) -> Iterator[Secret]:
    for match in re.finditer(_PEM_BLOCK_PATTERN, text):
        if format_name := _detect_pem_format(match[1]):
            yield Secret("private_key", *match.span(), format_name)
    for match in re.finditer(rf"(?<![\w-]){_WEB_TOKEN_PATTERN}", text, re.ASCII):
        # A period may follow the token, so try the first five segments (JWE) and the first three (JWS).
        for token in dict.fromkeys(
            ".".join(match[0].split(".")[:num_segments]) for num_segments in (5, 3)
        ):
            if format_name := detect_token_format(token):
                yield Secret(
                    "web_token", match.start(), match.start() + len(token), format_name
                )
    for match in re.finditer(_BASIC_AUTH_PATTERN, text, re.ASCII):
        if format_name := detect_basic_auth_format(decode_base64(match[1])):
            yield Secret("login", *match.span(1), format_name)
    for start, end in _find_encoded_spans(text):
        if decoded_secret := _decode_secret(
            "".join(text[start:end].split()), remaining_depth
        ):
            yield decoded_secret._replace(start=start, end=end)


def _find_encoded_spans(text: str) -> list[tuple[int, int]]:
    """Return the spans of hex or base64 strings, and of multiline blocks both with and without their short last line."""
    spans = {match.span() for match in re.finditer(_ENCODED_RUN_PATTERN, text)}
    if spans:
        spans |= {
            match.span(group)
            for match in re.finditer(_MULTILINE_ENCODED_PATTERN, text, re.ASCII)
            for group in (0, 1)
        }
    return sorted(spans)


def _detect_pem_format(body: str) -> str | None:
    body, num_cipher_headers = re.subn(
        _CIPHER_HEADER_PATTERN, "", re.sub(_LINE_BREAK_PATTERN, " ", body)
    )
    data = decode_base64(body.replace(" ", ""))
    if num_cipher_headers:
        return "pem-encrypted" if len(data) >= 48 and len(data) % 8 == 0 else None
    return detect_private_key_format(data)


def _decode_secret(encoded: str, remaining_depth: int) -> Secret | None:
    """Decode a hex or base64 string and return the binary private key or first validated secret it contains, if any."""
    hex_match = re.fullmatch(r"(?:0x)?([0-9A-Fa-f]+)", encoded)
    is_hex = hex_match and len(hex_match[1]) % 2 == 0
    encoding, data = (
        ("hex", bytes.fromhex(hex_match[1]))
        if is_hex
        else ("base64", decode_base64(encoded))
    )
    if format_name := detect_private_key_format(data):
        return Secret("private_key", 0, len(encoded), f"{encoding}/{format_name}")
    nested_secret = (
        next(_find_validated_secrets(data.decode(), remaining_depth - 1), None)
        if remaining_depth and data.isascii()
        else None
    )
    return nested_secret and nested_secret._replace(
        format=f"{encoding}/{nested_secret.format}"
    )

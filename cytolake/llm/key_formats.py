"""Detect secrets by validating their structure. Each detector returns a format name, or None."""

from __future__ import annotations

import base64
import binascii
import json
import re

# One-character codes for DER tags, used in the layout patterns below: integer, bit string, octet string,
# object identifier, sequence, and the optional fields [0] and [1].
_DER_TAG_CODES = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0xA0: "0",
    0xA1: "1",
    0x81: "1",
}
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes by algorithm (RFC 7518, RFC 8037). An RSA signature is as long as its key.
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": _RSA_SIZES
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded.replace("-", "+").replace("_", "/") + "=" * (-len(unpadded) % 4),
            validate=True,
        )
    except (binascii.Error, ValueError):
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format if ``data`` is exactly one complete private key. Public keys and certificates return None."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh" if _is_openssh_key(data[len(_OPENSSH_MAGIC) :]) else None
    outer_layout, outer_values = _parse_der_fields(data)
    if outer_layout != "s":
        return None
    layout, values = _parse_der_fields(outer_values[0])
    if layout == "so":
        scheme_layout, scheme_values = _parse_der_fields(values[0])
        return (
            "pkcs8-encrypted"
            if scheme_layout.startswith("d")
            and scheme_values[0].startswith(_ENCRYPTION_SCHEMES)
            else None
        )
    if not layout.startswith("i") or values[0] not in (b"\0", b"\1"):
        return None
    if (
        re.fullmatch("iso0?1?", layout)
        and _parse_der_fields(values[1])[0].startswith("d")
        and _parse_der_fields(values[2])[0]
    ):
        return "pkcs8"
    layout_patterns = {"pkcs1": "i{9}s?", "dsa": "i{6}", "sec1": "io0?1?"}
    return next(
        (
            name
            for name, pattern in layout_patterns.items()
            if re.fullmatch(pattern, layout) and len(values[1]) >= 20
        ),
        None,
    )


def detect_token_format(token: str) -> str | None:
    """Return a signed JWT's algorithm, or ``"jwe"`` if encrypted, when the header parses and the segment sizes are valid."""
    header, *segments = (decode_base64(segment) for segment in token.split("."))
    try:
        header_fields = json.loads(header)
    except (ValueError, RecursionError):
        return None
    algorithm = header_fields.get("alg") if isinstance(header_fields, dict) else None
    if not isinstance(algorithm, str):
        return None
    if len(segments) == 4:
        return (
            "jwe"
            if "enc" in header_fields
            and len(segments[1]) in (12, 16)
            and len(segments[3]) in (16, 24, 32)
            else None
        )
    return (
        algorithm
        if len(segments) == 2
        and len(segments[1]) in _SIGNATURE_SIZES.get(algorithm, ())
        else None
    )


def detect_basic_auth_format(data: bytes) -> str | None:
    """Return ``"basic"`` if ``data`` is a printable ``username:password`` pair, as used in HTTP Basic authentication."""
    return "basic" if re.fullmatch(rb"[!-9;-~]+:[ -~]+", data) else None


def _parse_der_fields(data: bytes) -> tuple[str, list[bytes]]:
    """Parse consecutive DER values into tag codes and contents. Both are empty unless the values span ``data`` exactly."""
    tags, contents, offset = [], [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            if length < 0x80 or num_length_bytes > 4:
                return "", []
            offset += num_length_bytes
        tags.append(_DER_TAG_CODES.get(tag, "?"))
        contents.append(data[offset : offset + length])
        offset += length
    return ("".join(tags), contents) if offset == len(data) else ("", [])


def _is_openssh_key(data: bytes) -> bool:
    """Check for three cipher and KDF fields, a key count of one, and the public and private keys. All but the count are length-prefixed."""
    offset = 0
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        value = int.from_bytes(data[offset : offset + 4])
        if field == "count" and value != 1:
            return False
        offset += 4 if field == "count" else 4 + value
    return offset == len(data) and value > 0

"""Allow or block pages by glob rules on their URLs."""

from __future__ import annotations

import posixpath
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.frames import ascii_lower, with_struct_fields
from cytolake.llm.wildcards import GlobAutomaton

Verdict = Literal["allow", "block"]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Characters that are equivalent to their percent-encoded form (RFC 3986, 2.3).
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")
# An address is already canonical unless it has userinfo, a port or a trailing dot in its host, no path,
# a percent-escape, a backslash, an empty segment or a dot segment.
_NON_CANONICAL_PATTERN = r"^[^/]*([@:]|\./|$)|[%\\]|//|/\.\.?(/|$)"


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for the URLs whose address matches a ``GlobAutomaton`` pattern.

    The address is a dot followed by the host and path: ``.www.example.com/en/1``. The leading dot lets
    ``*.example.com/**`` match the domain itself as well as its subdomains.
    """

    verdict: Verdict
    pattern: str
    name: str


def site_rules(sites: Iterable[tuple[Verdict, str]]) -> list[UrlRule]:
    """Rules for sites such as ``example.com/en/``: the host, its subdomains, and the paths that start so.

    They are ordered so that the longest site wins, and of equally long ones the first given.
    """
    rules = []
    for verdict, site in sorted(sites, key=lambda entry: -len(entry[1])):
        host, slash, path = re.sub(r"[*?\\]", r"\\\g<0>", site).partition("/")
        suffixes = [f"/{path}**"] if slash else ["", "/**"]
        rules += [
            UrlRule(verdict, f"*.{host.encode().lower().decode()}{suffix}", site)
            for suffix in suffixes
        ]
    return rules


def host_word_rules(verdict: Verdict, words: Iterable[str]) -> list[UrlRule]:
    """Build rules for hosts that contain one of ``words`` delimited by dots or hyphens, regardless of path."""
    return [
        UrlRule(verdict, f"*{left_sep}{word}{right_sep}*{path}", f"host word {word}")
        for word in words
        for left_sep in ".-"
        for right_sep in ".-"
        for path in ("", "/**")
    ]


def file_type_rules(verdict: Verdict, extensions: Iterable[str]) -> list[UrlRule]:
    """Build rules for paths that end in one of the file ``extensions``, in lowercase or uppercase."""
    return [
        UrlRule(verdict, f"*/**.{variant}", f"file type {extension}")
        for extension in extensions
        for variant in (extension.lower(), extension.upper())
    ]


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: Verdict = "allow",
    as_written: bool = False,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the name of the first matching ``rule``, and the ``verdict``.

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; its ASCII letters are lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Unless
    ``as_written`` is set, ``canonicalize_address`` is applied first so that equivalent URLs cannot bypass a rule.

    If no rule matches, ``rule`` is null and the verdict is ``default``. All rules are evaluated in one pass
    over the address, regardless of its length, and no shuffle is needed.
    """
    automaton = GlobAutomaton([rule.pattern for rule in rules])
    names = pa.array([rule.name for rule in rules], pa.string())
    verdicts = pa.array([rule.verdict for rule in rules], pa.string())

    def apply_rules(addresses: pa.Array) -> pa.Array:
        rule_idx = automaton.first_match(
            addresses if as_written else _canonicalize_addresses(addresses)
        )
        fields = {
            "rule": names.take(rule_idx),
            "verdict": verdicts.take(rule_idx).fill_null(default),
        }
        return pa.record_batch(fields).to_struct_array()

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = with_struct_fields(
        pages, F.struct(ascii_lower(host).alias("host"), path.alias("path"))
    )
    return with_struct_fields(
        parsed,
        F.arrow_udf(apply_rules, "rule string, verdict string")(
            F.concat(F.lit("."), "host", "path")
        ),
    )


def canonicalize_address(address: str) -> str:
    """Normalize an address to its canonical form, following RFC 3986, 6.2.

    Percent-escapes of unreserved characters are decoded and the rest are uppercased. Userinfo, the port and
    trailing dots are stripped from the host. The path starts with a slash and has no empty or dot segments;
    backslashes are treated as slashes.
    """

    def normalize_escape(match: re.Match[str]) -> str:
        character = chr(int(match[1], 16))
        return character if character in _UNRESERVED else match[0].upper()

    authority, _, path = (
        re.sub("%([0-9A-Fa-f]{2})", normalize_escape, address[1:])
        .replace("\\", "/")
        .partition("/")
    )
    host = re.sub(r":[0-9]*\Z", "", authority.rpartition("@")[2]).rstrip(".")
    normalized_path = posixpath.normpath("/" + path.lstrip("/")).rstrip("/")
    trailing_slash = "/" if path.rpartition("/")[2] in ("", ".", "..") else ""
    return f".{host.encode().lower().decode()}{normalized_path}{trailing_slash}"


def _canonicalize_addresses(addresses: pa.Array) -> pa.Array:
    is_non_canonical = pc.match_substring_regex(addresses, _NON_CANONICAL_PATTERN)
    canonicalized = [
        canonicalize_address(address)
        for address in addresses.filter(is_non_canonical).to_pylist()
    ]
    return pc.replace_with_mask(
        addresses, is_non_canonical, pa.array(canonicalized, addresses.type)
    )

"""Pure-Python reference implementations of field and CSV parsing, used to check Spark's results."""

from __future__ import annotations

import math
import re

from cytolake.functions.cells import MISSING_MARKERS
from cytolake.schema import ENTITIES, FLAT_COLUMNS, INTEGER_COLUMNS


def number_of(text):
    if text is None or not re.fullmatch(
        r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def id_of(name, prefix):
    id_text = (name or "").replace(prefix, "")
    return (
        int(id_text)
        if re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", id_text)
        and -(2**63) <= int(id_text) < 2**63
        else None
    )


def can_load(record):
    numbers = [number_of(record[column]) or 0.0 for column in INTEGER_COLUMNS]
    has_ids = all(
        id_of(record[entity.name], entity.prefix) is not None for entity in ENTITIES
    )
    return has_ids and all(
        number.is_integer() and -(2**63) <= number < 2**63 for number in numbers
    )


def records_of(content):
    """Parse CSV content into dicts keyed by ``FLAT_COLUMNS``, or return ``None`` if the file is malformed."""
    rows = _parse_csv_rows(content.removeprefix("\N{BYTE ORDER MARK}"))
    if (
        not rows
        or not set(FLAT_COLUMNS) <= set(rows[0])
        or max(map(len, rows)) > len(rows[0])
    ):
        return None
    header, *data_rows = ([*row, *[""] * len(rows[0])] for row in rows)
    raw_records = (
        {column: row[header.index(column)] for column in FLAT_COLUMNS}
        for row in data_rows
    )
    return [
        {
            column: None if text in MISSING_MARKERS else text
            for column, text in record.items()
        }
        for record in raw_records
    ]


def _parse_csv_rows(text):
    rows, row, field, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted":
            if token is None:
                return None
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token in (",", "\n", "\r\n", None):
            if token == "," or row or state != "start":
                row.append(field)
            if token != "," and row:
                rows, row = [*rows, row], []
            field, state = "", "start"
        elif token == '"' and state != "plain":
            field = field + token * (state == "closed")
            state = "quoted"
        else:
            field, state = field + token, "plain"
    return rows

"""A plain-Python reading of landed feed files, used to check the Spark reader.

It follows the file rules line by line: header dropped, empty lines skipped,
RFC 4180 quoting, exact value formats, and the malformed-line definition.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _ts(v):
    if not TS.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _date(v):
    if not DATE.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d").date()
    except ValueError:
        return None


def _bool(v):
    low = v.lower()
    return True if low == "true" else False if low == "false" else None


PARSERS = [str, _ts, str, _date, str, _bool, _ts]


def parse_line(text: str):
    """(typed values, malformed) of one data line."""
    unbalanced = False
    # Python's reader refuses a carriage return inside a line; another control character stands in.
    fields = [f.replace("\x1d", "\r") for f in next(csv.reader([text.replace("\r", "\x1d")], strict=False))]
    # An opening quote that never closes leaves the rest of the line in one field.
    stripped = text
    in_q = False
    i = 0
    start_of_field = True
    while i < len(stripped):
        ch = stripped[i]
        if in_q:
            if ch == '"':
                if i + 1 < len(stripped) and stripped[i + 1] == '"':
                    i += 1
                else:
                    in_q = False
        elif ch == '"' and start_of_field:
            in_q = True
        start_of_field = (ch == ",") and not in_q
        i += 1
    unbalanced = in_q
    malformed = unbalanced or len(fields) != 7
    values = []
    for idx, parser in enumerate(PARSERS):
        raw = fields[idx] if idx < len(fields) else ""
        if raw == "":
            values.append(None)
            continue
        v = parser(raw)
        if v is None:
            malformed = True
        values.append(v)
    return values, malformed


def read_file(lines: list[str]):
    """Yield (values, malformed, raw_line) for the data lines of one file's lines."""
    for text in lines[1:]:
        if text.endswith("\r"):
            text = text[:-1]
        if text == "":
            continue
        values, malformed = parse_line(text)
        yield values, malformed, text

"""Plain-Python versions of the landed-file rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq


def tokenize(line: str) -> list[tuple[str, bool]]:
    """Fields of a CSV line as (value, was_quoted), reading one character at a time."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            buf, j = [], i + 1
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append((line[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append(("", False))
            return fields


def clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def scan_text(field):
    value, quoted = field
    return None if value in ("", "NULL", "N/A", "NA") else value


def load_text(field):
    value, quoted = field
    if not quoted and value in ("", "NULL"):
        return None
    return value


def to_int(text, bits=64):
    if text is None:
        return None, True
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None, False
    v = int(text)
    if not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return None, False
    return v, True


def to_decimal(text):
    if text is None:
        return None, True
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None, False
    try:
        v = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, False
    return (v, True) if abs(v) < Decimal(10) ** 16 else (None, False)


def to_date(text):
    if text is None:
        return None, True
    for shape, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
                       (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date(), True
            except ValueError:
                pass
    return None, False


def to_bool(text):
    if text is None:
        return None, True
    return {"1": (True, True), "0": (False, True)}.get(text, (None, False))


CONVERT = {"bigint": to_int, "int": lambda t: to_int(t, 32), "string": lambda t: (t, True),
           "decimal(18,2)": to_decimal, "date": to_date, "boolean": to_bool}


def read_landed(folder: str) -> dict[str, list[tuple[int, str]]]:
    table = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["file_name"]].append((r["line_no"], clean(r["line"], r["line_no"])))
    return {k: sorted(v) for k, v in files.items()}

"""Line-by-line parsers used to check the Spark jobs."""

import csv
import re

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")


def fields_of(line):
    return next(csv.reader([line])) if line else [""]


def is_int(text):
    return bool(INTEGER.fullmatch(text)) and -(2 ** 31) <= int(text) < 2 ** 31


def is_decimal(text):
    return bool(DECIMAL.fullmatch(text))


def classify(rows):
    """rows: (export_id, line_no, line) -> list of (export_id, line_no, line, kind, fields)."""
    headers = {e: line for e, n, line in rows if n == 1}
    out = []
    for e, n, line in rows:
        if n == 1:
            kind = "header"
        elif line == "":
            kind = "empty"
        elif e in headers and line == headers[e]:
            kind = "repeated_header"
        else:
            kind = "data"
        out.append((e, n, line, kind, fields_of(line) if kind == "data" else None))
    return out


def ingest(rows, types):
    """Valid parsed rows for a fixed list of types ('int', 'double', 'string')."""
    valid = []
    for e, n, line, kind, fields in classify(rows):
        if kind != "data" or len(fields) != len(types):
            continue
        ok = True
        values = []
        for f, t in zip(fields, types):
            v = None if f == "" else f
            if v is not None and t == "int":
                ok = ok and is_int(v)
                v = int(v) if ok else None
            elif v is not None and t == "double":
                ok = ok and is_decimal(v)
                v = float(v) if ok else None
            values.append(v)
        if ok:
            valid.append((e, n, *values))
    return valid

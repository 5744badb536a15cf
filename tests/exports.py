"""Synthetic CSV exports and a sequential reference parser for malformed ones."""

import csv
import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tests.forum import EXPORT_FIELDS, format_csv_line
from tests.helpers import make_comment
from threadlens import schema

HEADER = format_csv_line(list(EXPORT_FIELDS))
_STRICT_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"\n]*+)'


def make_csv_record(key: str, **columns) -> str:
    return format_csv_line(
        [make_comment(key, **columns)[field] for field in EXPORT_FIELDS]
    )


def reference_salvage(text: str) -> Iterator[tuple]:
    """Try to parse a record at each line; yield line number, line count, status and values."""
    header, *lines = text.removesuffix("\n").split("\n")
    start = 0
    while start < len(lines):
        stop = start + 1
        n_quotes = lines[start].count('"')
        while n_quotes % 2 and stop < len(lines):
            stop, n_quotes = stop + 1, n_quotes + lines[stop].count('"')
        if values := _parse_valid_values(
            header.split(","), "\n".join(lines[start:stop])
        ):
            yield start + 2, stop - start, "kept", *values
            start = stop
        else:
            yield start + 2, 1, "quarantined", *[None] * len(schema.COMMENTS)
            start += 1


def _parse_valid_values(field_names: list[str], raw_record: str) -> list | None:
    if not re.fullmatch(",".join([_STRICT_FIELD] * len(field_names)), raw_record):
        return None
    fields = re.findall(f",({_STRICT_FIELD})", f",{raw_record}")
    unquoted = (
        next(csv.reader([field]))[0] if '"' in field else field for field in fields
    )
    values = {name: value or None for name, value in zip(field_names, unquoted)}
    timestamp = values["created_utc"]
    score = values["ups"]
    if None in map(values.get, schema.KEY_COLUMNS) or not re.fullmatch(
        "[+-]?[0-9]+", timestamp
    ):
        return None
    if score and not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", score
    ):
        return None
    values |= {"created_utc": int(timestamp), "ups": score and float(score)}
    in_range = -(2**63) <= int(timestamp) < 2**63 and math.isfinite(values["ups"] or 0)
    return [values[name] for name in schema.COMMENTS] if in_range else None

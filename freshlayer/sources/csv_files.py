"""Parse delivered CSV files held as bytes (``path, modification_time, length, content``).

This is the layout Spark's ``binaryFile`` source gives for a landing folder, so the
same code serves files read straight from storage and a table of landed files.

Spark's CSV reader cannot report what the delivery checks need -- record numbers,
field counts per record, whitespace-only lines, repeated header names, the offset
of the first invalid UTF-8 byte -- and it applies one header to every file read
together.  So each file is parsed inside a task with Python's ``csv`` module
(``mapInPandas``, one Arrow batch of files at a time), and everything after the
parse -- binding, null tokens, gates, counts -- is ordinary Spark expressions.
A file is the unit of work: with quoted newlines a CSV file cannot be split.

Dialect: comma separator, ``"`` quoting with doubled quotes, newlines allowed
inside quotes, LF or CRLF line ends, a leading UTF-8 BOM dropped.  A line holding
only whitespace is not a record.  The first record is the header.

The parse yields one row per file (``kind='file'``) with the header and counts,
one per data record (``kind='record'``) with the header's field count (``width``),
whether the whole file is ``clean``, the fields bound by lower-cased header name (first occurrence) and, on request,
the raw fields in file order, and one per whitespace-only line (``kind='blank'``, ``record_no`` =
the number of data records before it).
Records of files that are not valid UTF-8 are not emitted, only their file row.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's functions to the Python workers by value, so executors need
# no installed copy of the package to run the parse.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BOM = b"\xef\xbb\xbf"
_CHUNK = 20000

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("record_no", T.LongType(), True),
    T.StructField("n_fields", T.IntegerType(), True),
    T.StructField("width", T.IntegerType(), True),
    T.StructField("fields", T.ArrayType(T.StringType()), True),
    T.StructField("bound", T.ArrayType(T.StringType()), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("valid_utf8", T.BooleanType(), True),
    T.StructField("first_bad", T.LongType(), True),
    T.StructField("header", T.ArrayType(T.StringType()), True),
    T.StructField("data_rows", T.LongType(), True),
    T.StructField("short_records", T.LongType(), True),
    T.StructField("long_records", T.LongType(), True),
    T.StructField("blank_lines", T.LongType(), True),
    T.StructField("clean", T.BooleanType(), True),
])
_COLUMNS = [f.name for f in PARSED_SCHEMA.fields]


def _physical_lines(text: str) -> list[str]:
    """Lines split at LF, each keeping its terminator; no empty tail line."""
    pieces = text.split("\n")
    lines = [p + "\n" for p in pieces[:-1]]
    if pieces[-1]:
        lines.append(pieces[-1])
    return lines


def _decode(content: bytes) -> tuple[str, int | None, int]:
    """Text of the file after its BOM, the first invalid byte offset, the BOM size."""
    skip = len(_BOM) if content.startswith(_BOM) else 0
    body = content[skip:]
    try:
        return body.decode("utf-8"), None, skip
    except UnicodeDecodeError as err:
        return body.decode("utf-8", errors="surrogateescape"), err.start + skip, skip


# Stands for a carriage return that ends no line while the csv module reads a file:
# no decoded text holds this code point.
_LONE_CR = "\ud80d"
_INVALID = re.compile("[\udc80-\udcff]")


def _records(lines: list[str], lone_cr: bool) -> Iterator[tuple[list[str] | None, int]]:
    """Each record's fields and the lines read so far; fields are ``None`` where the rest can't be read."""
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(lines, delimiter=",", quotechar='"', doublequote=True, strict=False)
    while True:
        try:
            fields = next(reader)
        except StopIteration:
            return
        except csv.Error:
            yield None, len(lines)
            return
        yield ([f.replace(_LONE_CR, "\r") for f in fields] if lone_cr else fields), reader.line_num


def parse_file(
    path: str,
    content: bytes,
    bind_names: Sequence[str],
    modification_time=None,
    length=None,
    keep_fields: bool = False,
) -> Iterator[dict]:
    """Yield the file row, then record and blank-line rows, of one CSV file.

    Records carry their fields bound by name; ``keep_fields`` also keeps the raw
    fields in file order (for binding by position).
    """
    content = bytes(content) if content is not None else b""
    text, first_bad, _ = _decode(content)
    valid = first_bad is None
    marked = re.sub("\r(?!\n)", _LONE_CR, text) if "\r" in text else text
    lines = _physical_lines(marked)
    header: list[str] | None = None
    bind: list[int] = []
    width = 0
    data_rows = short = long_ = blanks = 0
    seen = 0
    out: list[dict] = []
    for fields, read in _records(lines, marked != text):
        start, seen = seen, read
        if fields is None:  # counts as a record with too few fields, which fails the dialect check
            data_rows, short = data_rows + 1, short + 1
            break
        if seen - start == 1 and not lines[start].strip():
            blanks += 1
            if valid:
                out.append({"path": path, "kind": "blank", "record_no": data_rows})
            continue
        if header is None:
            header = fields
            lowered = [h.lower() for h in header]
            bind = [lowered.index(n) if n in lowered else -1 for n in bind_names]
            width = len(header)
            continue
        data_rows += 1
        n = len(fields)
        short += n < width
        long_ += n > width
        if valid:
            out.append({
                "path": path,
                "kind": "record",
                "record_no": data_rows,
                "n_fields": n,
                "width": width,
                "fields": fields if keep_fields else None,
                "bound": [fields[i] if 0 <= i < n else None for i in bind],
            })
    # Every record is as wide as the header, and no header name repeats.
    clean = short + long_ == 0 and header is not None and len({h.lower() for h in header}) == width
    readable = header is not None and not any(map(_INVALID.search, header))
    yield {
        "path": path,
        "kind": "file",
        "record_no": 0,
        "width": width if header is not None else None,
        "modification_time": modification_time,
        "length": length,
        "valid_utf8": valid,
        "first_bad": first_bad,
        "header": header if readable else None,
        "data_rows": data_rows,
        "short_records": short,
        "long_records": long_,
        "blank_lines": blanks,
        "clean": clean,
    }
    for item in out:
        item["clean"] = clean
        yield item


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Rows as a pandas frame of object columns, so missing values stay ``None``."""
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in _COLUMNS})


def parse_landed(files: DataFrame, bind_names: Sequence[str], keep_fields: bool = False) -> DataFrame:
    """Parse every file of ``files`` (needs ``path`` and ``content``) in Spark tasks."""
    names = list(bind_names)
    has_time = "modification_time" in files.columns
    has_len = "length" in files.columns
    cols = ["path", "content"] + (["modification_time"] if has_time else []) + (
        ["length"] if has_len else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buf: list[dict] = []
            for row in batch.itertuples(index=False):
                rec = row._asdict()
                for item in parse_file(
                    rec["path"], rec["content"], names,
                    rec.get("modification_time"), rec.get("length"), keep_fields,
                ):
                    buf.append(item)
                    if len(buf) >= _CHUNK:
                        yield _frame(buf)
                        buf = []
            if buf:
                yield _frame(buf)

    return files.select(*cols).mapInPandas(run, PARSED_SCHEMA)

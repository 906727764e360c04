"""Parsing and gating of landed CSV files built byte by byte in the test."""

from __future__ import annotations

import pytest

from builders import HEADER, delivery, landed, row
from freshlayer.operators import quality
from freshlayer.plans.landing import BIND_NAMES
from freshlayer.sources import archive as archiving
from freshlayer.sources.csv_files import parse_file, parse_landed
from freshlayer.sources.layers import LayerStore

# Every file below is made up for the test; several are corrupted on purpose.
GOOD = delivery(row(), row(id="rs8"))
FILES = {
    "landing/a/good.csv": GOOD,
    "landing/a/bom_crlf.csv": ("﻿" + GOOD).replace("\n", "\r\n"),
    "landing/a/quoted.csv": HEADER + 'chr1,1,rs1,A,G,1,PASS,"a, ""b""\nc",GT,S1,0/1,lab,POS\n',
    "landing/a/blank_lines.csv": HEADER + "\n   \n" + row() + "\n\t\n",
    "landing/a/short_long.csv": HEADER + "chr1,1,rs1\n" + row() + ",x,y\n",
    "landing/a/repeated.csv": HEADER.strip() + ",CHROM\n" + row() + ",z\n",
    "landing/a/bad_utf8.csv": HEADER.encode() + b"chr1,1,rs1,A,G,1,PASS,\xff\xfe,GT,S1,0/1,lab,POS\n",
    "landing/a/zero.csv": b"",
    "landing/a/header_only.csv": HEADER,
    "landing/a/missing.csv": "chrom,pos,id,ref,filter,info,format,muestra,valor,origen,resultado\n"
                              "chr1,1,rs1,A,PASS,x,GT,S1,0/1,lab,POS\n",
    "landing/a/extra.csv": HEADER.strip() + ",foo\n" + row() + ",bar\n",
    "landing/a/na_key.csv": delivery(row(id="NA")),
    "landing/a/blank_key.csv": delivery(row(id=" ")),
    "history/h.csv": "a,b\n1,2\n",
}


@pytest.fixture(scope="module")
def parsed(spark):
    return parse_landed(landed(spark, FILES), BIND_NAMES).cache()


def by_path(df, col):
    return {r["path"].split("/")[-1]: r[col] for r in df.collect()}


def test_utf8_gate_reports_the_first_bad_byte(parsed):
    report = quality.utf8_report(parsed)
    valid = by_path(report, "valid")
    assert not valid["bad_utf8.csv"] and valid["bom_crlf.csv"] and valid["zero.csv"]
    offset = len(HEADER.encode()) + len("chr1,1,rs1,A,G,1,PASS,")
    assert by_path(report, "first_bad")["bad_utf8.csv"] == offset


def test_gate_report_names_the_first_failing_gate(parsed):
    failure = by_path(quality.gate_report(parsed.where("path like 'landing/%'")), "failure")
    assert failure == {
        "good.csv": None,
        "bom_crlf.csv": None,
        "quoted.csv": None,
        "blank_lines.csv": None,
        "short_long.csv": "dialect",
        "repeated.csv": "dialect",
        "bad_utf8.csv": "utf8",
        "zero.csv": "empty",
        "header_only.csv": "empty",
        "missing.csv": "columns",
        "extra.csv": "columns",
        "na_key.csv": "key",
        "blank_key.csv": None,
    }


def test_missing_and_extra_columns_are_listed(parsed):
    report = {r["path"].split("/")[-1]: r for r in quality.required_columns(parsed).collect()}
    assert report["missing.csv"]["missing"] == ["alt", "qual"]
    assert report["extra.csv"]["extra"] == ["foo"]
    assert report["good.csv"]["passed"]


def test_scan_keeps_quotes_newlines_and_nulls_tokens(parsed):
    rows = quality.scan_records(parsed, clean_only=True)
    quoted = rows.where("path = 'landing/a/quoted.csv'").first()
    assert quoted["info"] == 'a, "b"\nc'
    crlf = rows.where("path = 'landing/a/bom_crlf.csv'").collect()
    assert [r["resultado"] for r in crlf] == ["POS", "POS"]
    assert rows.where("path = 'landing/a/na_key.csv'").first()["id"] is None
    blanks = rows.where("path = 'landing/a/blank_lines.csv'").collect()
    assert [r["record_no"] for r in blanks] == [1]


def test_dialect_problems(parsed):
    found = sorted(
        (r["path"].split("/")[-1], r["kind"], r["record_no"], r["fields"])
        for r in quality.dialect_problems(parsed).collect()
    )
    assert found == [
        ("blank_lines.csv", "blank_line", 0, None),
        ("blank_lines.csv", "blank_line", 0, None),
        ("blank_lines.csv", "blank_line", 1, None),
        ("repeated.csv", "repeated_header", 0, None),
        ("short_long.csv", "long_record", 2, 15),
        ("short_long.csv", "short_record", 1, 3),
    ]


def test_header_names_are_lowered_not_trimmed(spark):
    files = {"landing/h.csv": "﻿Chrom, POS,Id\n1,2,3\n"}
    got = quality.header_names(parse_landed(landed(spark, files), BIND_NAMES)).collect()
    assert [(r["position"], r["name"], r["bound"]) for r in got] == [
        (1, "Chrom", "chrom"), (2, " POS", " pos"), (3, "Id", "id")]


def test_parse_file_counts_records_of_invalid_files():
    items = list(parse_file("p", b"a,b\n1,\xff\n2,3\n", ["a", "b"]))
    head = items[0]
    assert head["valid_utf8"] is False and head["data_rows"] == 2 and head["header"] == ["a", "b"]
    assert len(items) == 1


def test_archive_round_trip_is_byte_exact(spark, scratch):
    files = landed(spark, {k: v for k, v in FILES.items() if k.startswith("landing/")})
    store = LayerStore(spark, scratch)
    store.append_archive(archiving.archive_rows(files, "2025-01-06 05:00:00"), "archive")
    check = archiving.compare_archive(files, store.archive()).collect()
    assert len(check) == 13
    assert all(r["archived"] and r["same_length"] and r["same_bytes"] for r in check)
    keys = {r["archive_key"] for r in store.archive().collect()}
    assert "raw/2025/01/06/bad_utf8.csv" in keys

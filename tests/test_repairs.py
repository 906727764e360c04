"""Reports of the backfill and the rebuild from files, on a small inbox the test writes."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import delivery, landed, row
from freshlayer.plans import landing, repairs
from freshlayer.spec import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS) + "\n"


def past(id: str, pos: str = "1", time: str = "2023-05-01 05:00:00") -> str:
    """One made-up history record."""
    return f"chr1,{pos},{id},A,G,1,PASS,,GT,S9,0/1,lab_t,{time},POS\n"


@pytest.fixture()
def folder(spark, scratch):
    landed(spark, {
        "landing/2024/01/01/good.csv": delivery(row("rs1", pos="10"), row("rs2", pos="20")),
        "landing/2024/01/01/key.csv": delivery(row("NA")),
        "landing/2024/01/01/number.csv": delivery(row("rs3"), row("rs4", pos="x")),
        "landing/2024/01/01/zero.csv": b"",
        "history/good.csv": HEADER + past("rs1", "5") + past("rs5", "6"),
        "history/number.csv": HEADER + past("rs6", "1.0"),
        "history/short.csv": HEADER + past("rs7") + "chr1,1\n",
        "history/time.csv": HEADER + past("rs8", time="01/05/2023"),
        "history/bytes.csv": HEADER.encode() + b"\xff\n",
        "history/header.csv": HEADER,
        "history/zero.csv": b"",
    }).write.parquet(f"{scratch}/inbox_files.parquet")
    return scratch


def test_backfill_reports_each_file(spark, folder):
    got = {r["path"]: (r["rows_loaded"], r["failure"]) for r in landing.backfill_report(spark, folder).collect()}
    assert got == {
        "history/good.csv": (2, None),
        "history/number.csv": (1, None),
        "history/short.csv": (0, "fields"),
        "history/time.csv": (0, "time"),
        "history/bytes.csv": (0, "utf8"),
        "history/header.csv": (0, None),
        "history/zero.csv": (0, None),
    }


def test_rebuild_leaves_faulty_files_out_whole(spark, folder):
    rows = repairs.archive_rebuild(spark, folder).collect()
    assert {r["id"]: (r["pos"], r["fecha_copia"]) for r in rows} == {
        "rs1": (10, dt.datetime(2024, 1, 1)),
        "rs2": (20, dt.datetime(2024, 1, 1)),
        "rs5": (6, dt.datetime(2023, 5, 1, 5)),
    }
    assert len(rows) == 3

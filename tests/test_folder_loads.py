"""A real landing folder: every file is archived, gated, appended and logged."""

from __future__ import annotations

import os

from freshlayer.plans.folder_loads import load_folder
from freshlayer.sources.layers import LayerStore
from freshlayer.spec import SOURCE_COLUMNS

HEADER = ",".join(SOURCE_COLUMNS)
ROW = "chr1,12,rs1,A,T,9.5,PASS,i,GT,s1,0/1,lab,POS"

# Deliveries made up for the test: their bytes, the gate that rejects them, and their records.
FILES = {
    "landing/2025/01/06/plain.csv": (f"{HEADER}\n{ROW}\n{ROW}\n".encode(), None, 2),
    "landing/2025/01/06/lab norte +1 100%.csv": (f"{HEADER}\n{ROW}\n".encode(), None, 1),
    "landing/" + "/".join(["a-long-folder-name" * 8] * 3) + "/long path.csv": (f"{HEADER}\n{ROW}\n".encode(), None, 1),
    "landing/empty.csv": (b"", "empty", 0),
    "landing/header only.csv": (HEADER.encode(), "empty", 0),
    "landing/latin.csv": (f"{HEADER}\n{ROW}ñ".encode("latin-1"), "utf8", 0),
    "landing/no key.csv": (f"{HEADER}\n{ROW.replace('rs1', 'NA')}\n".encode(), "key", 0),
    "landing/wide.csv": (f"{HEADER}\n{ROW},more\n".encode(), "dialect", 0),
}


def write(folder: str) -> None:
    for name, (content, _, _) in FILES.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as out:
            out.write(content)


def test_every_file_is_loaded_or_named(spark, scratch):
    write(f"{scratch}/drop")
    store = LayerStore(spark, f"{scratch}/layers")
    for _ in range(2):  # a second load replaces the first
        found = {r.path: (r.length, r.failure, r.rows_loaded) for r in load_folder(store, f"{scratch}/drop", "2025-01-06 05:00:00.5").collect()}
        assert found == {name: (len(content), gate, rows) for name, (content, gate, rows) in FILES.items()}
        assert {r.path: bytes(r.content) for r in store.archive().collect()} == {name: content for name, (content, _, _) in FILES.items()}
        assert store.raw().count() == 4
        logged = {r.archivo: (r.status, r.filas_raw, r.error) for r in store.logs().collect()}
        assert store.logs().count() == len(FILES) == len(logged)
        assert all(logged[n][:2] == ("ERROR" if gate else "SUCCESS", rows) for n, (_, gate, rows) in FILES.items())
        assert "empty" in logged["landing/empty.csv"][2]


def test_an_empty_folder_loads_nothing(spark, scratch):
    os.makedirs(f"{scratch}/drop/landing")
    store = LayerStore(spark, f"{scratch}/layers")
    assert load_folder(store, f"{scratch}/drop", "2025-01-06 05:00:00").count() == 0
    assert store.raw().count() == 0 and store.logs().count() == 0

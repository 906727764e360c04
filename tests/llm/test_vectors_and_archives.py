"""Embedding and archive operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from freshlayer.llm.components import components
from freshlayer.llm.impact_search import build_index, search
from freshlayer.llm.vector_dedup import near_duplicate_vectors
from freshlayer.llm.warc_archive import read_archives, resolved, write_archives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 24))
    near = [c + s * rng.standard_normal(24) for c in centres for s in (0, 0, 0.02, 0.1, 0.15, 0.3)]
    found = [(i, np.float32(v).tolist(), i % 5 % 2) for i, v in enumerate([*near, *rng.standard_normal((150, 24))])]
    found += [(900 + i, found[0][1], 0) for i in range(9)] + [(920, [2 * x for x in found[0][1]], 0)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf"), *[1.0] * 23], [1.0, 2.0]]
    return found + [(1000 + 100 * i, v, 0) for i, v in enumerate(odd)] + [(1800, found[0][1], None), (None, found[0][1], 0)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)


def sound(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_linked_vectors(spark, vectors, rows):
    own = [r for r in rows if sound(r[1]) and any(r[1]) and r[2] is not None and r[0] is not None]
    unit = [np.array(r[1]) / np.linalg.norm(r[1]) for r in own]
    linked = lambda i, j: i != j and own[i][2] == own[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98
    links = [[j for j in range(len(own)) if linked(i, j)] for i in range(len(own))]
    group = [r[0] for r in own]
    for _ in own:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(own))]
    expected = {r[0]: (0, r[0], True) for r in rows} | {r[0]: (len(n), g, g == r[0]) for r, n, g in zip(own, links, group)}
    found = near_duplicate_vectors(vectors, tile_size=50).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert max(n for n, _, _ in expected.values()) >= 10
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_inner_products(spark, vectors, rows):
    whole = {r[0]: np.pad(np.floor(1024 * np.array(r[1])), (0, 24 - len(r[1]))).astype(int) for r in rows if sound(r[1]) and r[0] is not None}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    found = search(build_index(vectors, shard_size=70), vectors.where("vec_id % 20 = 0"), k=10, block_size=5)
    assert {tuple(r) for r in found.collect()} == expected
    few = vectors.where("vec_id in (0, 20, 1000)")
    assert search(build_index(few), few).count() == 2
    assert search(build_index(few.limit(0)), few.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, *[(7, i) for i in range(300, 400)], (5, 5), (399, 6), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 6 for i in [6, 7, *range(300, 400)]}
    assert components(links.limit(0)).count() == 0


def test_archives_read_back_with_each_payload_once(spark, scratch):
    tricky = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    html = ["<p>é</p>", tricky, "<p>é</p>", None, "", tricky, "x" * 300_000, "<p>é</p>"]
    rows = [(i, None if i == 2 else f"http://a.example/{i} \n", h, "x") for i, h in enumerate(html)] + [(0, "u", html[0], "x"), (None, "u", html[0], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    write_archives(pages, f"{scratch}/warc", records_per_file=3)
    records = read_archives(spark, f"{scratch}/warc")
    payloads = {(r.page_id, bytes(r.payload)) for r in records.where("record_type = 'response'").collect()}
    assert payloads == {(i, (html[i] or "").encode()) for i in (0, 1, 3, 6)}
    found = sorted(map(tuple, resolved(records).collect()), key=str)
    first = {h or "": min(i for i, x in enumerate(html) if (x or "") == (h or "")) for h in html}
    expected = []
    for page, _, text, _ in rows:
        data, original = (text or "").encode(), first[text or ""]
        kind = ("response", None) if page == original else ("revisit", original)
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind))
    assert found == sorted(expected, key=str)
    write_archives(pages.limit(0), f"{scratch}/none")
    assert resolved(read_archives(spark, f"{scratch}/none")).count() == 0

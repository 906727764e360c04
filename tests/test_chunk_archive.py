"""Files archived in chunks come back byte for byte, and shared content is stored once."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from builders import T0, landed
from freshlayer.sources.chunk_archive import MOST, ChunkArchive, cut_places


def noise(size: int, seed: int) -> bytes:
    return random.Random(seed).randbytes(size)


def test_chunks_cover_the_file_and_have_a_bounded_size():
    for content in (b"", b"a", noise(300_000, 1), b"\0" * 200_000, b"ab,c\n" * 50_000, noise(5_000_000, 2)):
        ends = cut_places(content)
        assert (ends[-1] if ends else 0) == len(content)
        assert all(0 < b - a <= MOST for a, b in zip([0, *ends], ends))


def test_an_inserted_line_changes_only_the_chunks_around_it():
    content = noise(9_000_000, 3)  # several slices
    for at in (0, 4_194_300, 6_000_000):
        changed = content[:at] + b"one more line\n" + content[at:]

        def chunks(data):
            ends = cut_places(data)
            return {data[a:b] for a, b in zip([0, *ends], ends)}

        assert sum(map(len, chunks(changed) - chunks(content))) <= 64 << 10


def test_archive_restores_every_file_and_stores_shared_content_once(spark, scratch):
    first = noise(400_000, 4)
    files = {"b.csv": first, "a copy.csv": first, "empty.csv": b"", "bad.csv": b"id\n\xff\xfe\n", "zeros": b"\0" * 300_000}
    older = landed(spark, {"b.csv": first}, T0 - timedelta(days=1))
    archive = ChunkArchive(spark, scratch)
    archive.add(older.union(landed(spark, {k: v for k, v in files.items() if k != "b.csv"})))
    new = {r.path: r.new_bytes for r in archive.files().collect()}
    assert new["b.csv"] == len(first) and new["a copy.csv"] == new["empty.csv"] == 0
    assert new["bad.csv"] == 6 and 0 < new["zeros"] < 2 * MOST

    resent = first[:200_000] + b"line\n" + first[200_000:]
    archive.add(landed(spark, {"b.csv": resent, "c.csv": first}))
    later = {r.path: r.new_bytes for r in archive.files().where("addition like '0000000002-%'").collect()}
    assert later["c.csv"] == 0 and 0 < later["b.csv"] <= 64 << 10

    restored = {r.path: bytes(r.content) for r in archive.restore().collect()}
    assert restored == files | {"b.csv": resent, "c.csv": first}


def test_a_path_given_twice_is_refused_and_leaves_nothing(spark, scratch):
    archive = ChunkArchive(spark, scratch)
    twice = landed(spark, {"a": b"1"}).union(landed(spark, {"a": b"2"}))
    with pytest.raises(ValueError):
        archive.add(twice)
    assert archive.files().isEmpty() and archive.restore().isEmpty()

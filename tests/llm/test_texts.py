"""Text operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freshlayer.llm import passage_dedup, shards
from freshlayer.llm.line_index import CuckooFilter, LineIndex, remove_repeated_lines
from freshlayer.llm.minhash_dedup import near_duplicates, without_near_duplicates
from freshlayer.llm.neighbour_quality import fit_on, score_quality
from freshlayer.llm.pair_index_bpe import encode_and_decode
from freshlayer.llm.passage_dedup import Anchored, remove_repeated_passages
from freshlayer.llm.sequence_packing import fullest, pack
from freshlayer.llm.token_attribution import attribute, line_lengths, section_tokens
from freshlayer.llm.word_tokens import load, read_tokenizer

SCHEMA = "doc_id long, text string, N_Lines string, runs string, dropped string, doc string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mí", "nu", "ST") for b in ("ra", "te", "si", "ço", "du", "'s", ".", "!!")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    base, passage, line = prose(rng, 120), prose(rng, 50), prose(rng, 12)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in (5, 60, 119)]
    rows = [base, *near, base.upper(), base.lower(), None, "", " \t\n ", "one", "ONE", "two words", "\n\n", "x" * 70_000 + " y"]
    rows += [prose(rng, rng.randrange(40, 90)) for _ in range(12)]
    rows += [f"{prose(rng, 45)}\n {line} \n{prose(rng, 45)} {passage} {prose(rng, 9)}" for _ in range(7)]
    rows += [prose(rng, 30_000), "again " * 90, "a <|endoftext|>b a b ΣΑΣ İx é ✨ 12's"]
    return list(enumerate(rows)) + [(None, base), (None, None), (3, near[2])]  # no id, and a repeated row


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", None, "x", "y") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})


def without_lines(texts, min_docs):
    held = defaultdict(set)
    for doc, text in texts:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 40:
                held[key(line)].add(doc)
    stays = lambda doc, line: doc is None or len(held[key(line)]) < min_docs or doc == max(held[key(line)])
    return Counter((d, None if t is None else "\n".join(x for x in t.split("\n") if stays(d, x))) for d, t in texts)


def test_repeated_lines_stay_only_in_the_largest_document(docs, texts, nothing):
    found = remove_repeated_lines(docs)
    assert Counter((r.doc_id, r.text) for r in found.collect()) == without_lines(texts, 5)
    assert found.agg({"n_dropped": "sum"}).first()[0] == 6
    assert set(found.columns) == {"doc_id", "text", "runs", "dropped", "doc", "n_lines", "n_dropped"}
    assert remove_repeated_lines(nothing).count() == 0


def test_lines_travel_to_filters_too_large_for_every_task(spark, docs, texts, monkeypatch):
    monkeypatch.setattr("freshlayer.llm.line_index.SHARD_KEYS", 0.2)
    index = LineIndex(spark, min_docs=5, shards=2, most_filter_bytes=0)
    index.insert(docs)
    assert index.shards > 2 and index._small_filters() is None
    some = docs.select("doc_id", "text").where("doc_id is not null")
    assert 0 < index._maybe_repeated(some).count() < index._lines(some).count() / 2
    assert Counter((r.doc_id, r.text) for r in index.clean(docs).collect()) == without_lines(texts, 5)


def test_deleting_documents_undoes_their_insertion(spark, docs, texts):
    index = LineIndex(spark, min_docs=5)
    late = docs.where("doc_id >= 30")
    index.insert(docs.where("doc_id < 30"))
    before = {tuple(r) for r in index.repeated.collect()}
    index.insert(late)
    assert {tuple(r) for r in index.repeated.collect()} != before
    assert Counter((r.doc_id, r.text) for r in index.clean(docs).collect()) == without_lines(texts, 5)
    index.delete(late)
    assert {tuple(r) for r in index.repeated.collect()} == before
    assert index.clean(docs).agg({"n_dropped": "sum"}).first()[0] == 0


def test_deleting_many_lines_keeps_those_of_an_earlier_filter(spark):
    def pair(first: int, name: str, lines: int):
        text = "\n".join(f"a long line that both of these documents hold, {name} {i}" for i in range(lines))
        return spark.createDataFrame([(first, text), (first + 1, text)], "doc_id long, text string")

    index, few, many = LineIndex(spark, min_docs=2, shards=1), pair(0, "few", 20), pair(2, "many", 60_000)
    index.insert(few)
    index.insert(many)
    index.delete(many)
    assert {r.doc_id: r.n_dropped for r in index.clean(few).collect()} == {0: 20, 1: 0}


def test_cuckoo_filter_never_loses_a_key():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 3000)
    held = CuckooFilter.sized(len(keys))
    assert all(held.add(k) for k in keys.tolist()) and held.contains(keys).all()
    assert all(held.remove(k) for k in keys[:1500].tolist())
    assert held.contains(keys[1500:]).all() and held.contains(keys[:1500]).mean() < 0.01
    full = CuckooFilter.sized(8)
    inside = [k for k in keys.tolist() if full.add(k)]
    assert len(inside) < len(keys) and full.contains(np.array(inside)).all()


def test_groups_of_near_duplicates(docs, texts, nothing):
    sets = defaultdict(list)
    for doc, text in texts:
        words = (text or "").encode().lower().split()
        sets[doc].append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = {d: d for d in sets if d is not None}
    for _ in group:
        for a, b in combinations(group, 2):
            if any(100 * len(x & y) >= 80 * len(x | y) > 0 for x in sets[a] for y in sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs, words=2).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(d, g, d == g) for d, g in group.items()} | {(None, None, True)}
    assert sorted(r.n_shingles for r in found) == sorted(len(s) for own in sets.values() for s in own)
    left = without_near_duplicates(docs, words=2)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {d for d, g in group.items() if d == g} | {None}
    assert near_duplicates(nothing).count() == 0


def test_similar_pairs_within_a_family_of_less_similar_texts(spark):
    """All texts share a template (77 % the same); each two share some words more (82 %)."""
    template, rows = [f"t{i}" for i in range(300)], []
    for doc in range(400):
        rows.append((doc, " ".join(template + [f"p{doc // 2}-{i}" for i in range(12)] + [f"d{doc}-{i}" for i in range(33)])))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {doc: doc - doc % 2 for doc in range(400)}


@pytest.mark.parametrize("n", [35, 3])
def test_repeated_passages_go(docs, texts, nothing, n):
    windows, expected = Counter(), Counter()
    split = [(d, t, (t or "").encode().split()) for d, t in texts]
    for _, _, words in split:
        windows.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for doc, text, words in split:
        gone = {k for i in range(len(words) - n + 1) if windows[tuple(words[i : i + n])] > 1 for k in range(i, i + n)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected[doc, left if gone else text, len(words), len(gone)] += 1
    for most_cells in (1 << 26, 0):  # the sketch in every task, and in shards
        found = remove_repeated_passages(docs, n=n, most_cells=most_cells)
        assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()) == expected
    assert remove_repeated_passages(nothing).count() == 0


def test_a_sketch_in_shards_drops_most_windows_that_occur_once(spark):
    rng = random.Random(8)
    shared = prose(rng, 60)
    rows = [(i, i, f"{prose(rng, 400)} {shared if i % 10 == 0 else ''}") for i in range(60)]
    texts = spark.createDataFrame(rows, "doc long, twin long, text string")
    shards = 4
    sketch = passage_dedup.repeated_cells(texts.select("text"), 35, shards)
    marked = passage_dedup._marked(texts, 35, sketch, shards)
    assert {r.doc for r in marked.collect()} == set(range(0, 60, 10))
    kept = passage_dedup._candidates(marked, 35, shards).agg({"size": "sum"}).first()[0]
    assert 6 * 26 <= kept < 6 * 60


def test_every_task_gets_a_sketch_with_few_repeated_cells(spark, monkeypatch):
    """A sketch of eight shards whose repeated cells fit into one."""
    rng = random.Random(10)
    shared = prose(rng, 60)
    docs = spark.createDataFrame([(i, f"{prose(rng, 90)} {shared if i % 10 == 0 else ''}") for i in range(60)], "doc_id long, text string")
    monkeypatch.setattr(passage_dedup, "_sketch_shards", lambda texts: 8)
    found = {m: sorted(map(tuple, remove_repeated_passages(docs, most_cells=m).collect())) for m in (0, 8 * passage_dedup.CELLS)}
    monkeypatch.setattr(passage_dedup, "_marked", None)  # no text has to learn which anchors are repeated
    assert sorted(map(tuple, remove_repeated_passages(docs, most_cells=passage_dedup.CELLS).collect())) == found[0] == found[8 * passage_dedup.CELLS]
    assert [r[0] for r in found[0] if r[-1]] == list(range(0, 60, 10))


def test_only_texts_that_may_lose_words_travel_to_a_join(spark, monkeypatch):
    rng, travelled = random.Random(9), []
    shared = prose(rng, 60)
    rows = [(i, f"{prose(rng, 90)} {shared if i % 10 == 0 else ''}") for i in range(60)]

    def split(rows, *keys):
        parts = shards.split_by_key(rows, *keys)
        travelled.append((parts[0].count(), parts[1].count()))
        return parts

    monkeypatch.setattr(passage_dedup, "split_by_key", split)
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), n=35, most_cells=0)
    assert {r.doc_id for r in found.collect() if r.n_removed} == set(range(0, 60, 10)) and found.count() == 60
    assert travelled == [(6, 54), (6, 54)]


def test_a_filter_of_keys_never_loses_a_row(spark, monkeypatch):
    rows = spark.range(-500, 500).withColumn("key", F.xxhash64("id"))
    for flags in (1, 1 << 20):
        monkeypatch.setattr(shards, "FLAGS", flags)
        maybe, others = shards.split_by_key(rows, F.col("key"), rows.where("id % 5 = 0"), F.col("key"))
        inside = {r.id for r in maybe.collect()}
        assert inside >= set(range(-500, 500, 5)) and maybe.columns == rows.columns
        assert inside | {r.id for r in others.collect()} == set(range(-500, 500)) and len(inside) + others.count() == 1000
    assert len(inside) < 210


def test_a_short_text_alone_has_no_window():
    for words in range(41):
        found = Anchored(pa.array([" ".join(f"w{i}" for i in range(words))]), 35)
        assert found.size.sum() == len(found.windows) == max(0, words - 34)


def test_ids_equal_those_of_the_tokenizers_library(docs, texts, nothing):
    tokenizer, expected = load(read_tokenizer(None)), Counter()
    for doc, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        expected[doc, len(ids), *digests] += 1
    found = encode_and_decode(docs).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert Counter(map(tuple, found.collect())) == expected
    assert encode_and_decode(nothing).count() == 0


def test_packing_is_whole_and_tight(docs, texts, nothing):
    tokenizer, expected = load(read_tokenizer(None)), Counter()
    for doc, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 512):
            part = np.array(ids[at : at + 512], "<u4")
            expected[doc, at // 512, at, len(part), zlib.crc32(part.tobytes()), tuple(part.tolist())] += 1
    found = pack(docs, capacity=512, keep_ids=True).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in found) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= 1 + -(-sum(r.length for r in found) // 512)  # no packing has fewer than that less one
    assert pack(nothing).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        chosen, counts = fullest(dict(Counter(lengths)), 50), Counter(lengths)
        sums = {sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k)}
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 50)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_tokens_of_lines_add_up(docs, texts, nothing):
    tokenizer, expected = load(read_tokenizer(None)), Counter()
    for doc, text in texts:
        begins, at = [a for a, _ in tokenizer.encode(text or "", add_special_tokens=False).offsets], 0
        for i, line in enumerate((text or "").split("\n")):
            end = at + len(line) + 1
            expected[doc, i, sum(at <= b < end for b in begins)] += 1
            at = end
    found = section_tokens(docs.withColumn("lines", line_lengths("text")), "lines").select("doc_id", "section", "n_tokens")
    assert Counter(map(tuple, found.collect())) == expected
    assert section_tokens(nothing.withColumn("lines", line_lengths("text")), "lines").count() == 0


def test_tokens_that_cross_an_edge_follow_the_rule():
    tokens, sections = np.array([[0, 3], [3, 9], [9, 10], [12, 20]]), np.array([[0, 4], [4, 10], [13, 15], [15, 20]])
    assert attribute(tokens, sections, "begin").tolist() == [2, 1, 0, 0, 1]
    assert attribute(tokens, sections, "most").tolist() == [1, 2, 0, 1, 0]


def test_quality_is_learnt_from_labelled_texts(spark, nothing):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choice(("the", "of", "house", "tree", "and", "runs", "green")) for _ in range(60))
    bad = lambda: " ".join([rng.choice(("WIN", "BUY", "NOW")) + "!!"] * 30)  # made-up junk
    rows = [(i, good() if i % 3 else bad(), "x") for i in range(300)] + [(500, "", "x"), (501, None, "x"), (None, good(), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SCORE string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(7, None), (9000, 1), (None, 0)], "doc_id long, label int")
    found = score_quality(docs, fit_on(docs, labels)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and 150 <= r.doc_id < 300)
    assert score_quality(nothing, fit_on(nothing, labels)).count() == 0
    assert {r.score for r in score_quality(docs, fit_on(docs, labels.limit(0))).collect()} == {0.5}

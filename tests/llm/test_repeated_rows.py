"""Ids and rows that occur more than once, null section lengths and words without end."""

from __future__ import annotations

import random
import time
import weakref

import numpy as np

from freshlayer.llm import word_tokens
from freshlayer.llm.impact_search import build_index, search
from freshlayer.llm.pair_index_bpe import PairIndexTokenizer
from freshlayer.llm.token_attribution import section_tokens
from freshlayer.llm.vector_dedup import near_duplicate_vectors
from freshlayer.llm.word_tokens import CHARACTERS_A_WORD, WordTokens, read_tokenizer

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_vectors_that_share_an_id_keep_their_own_links(spark):
    a, b, c = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, a), (1, b), (2, a), (3, [0.99, 0.01, 0.0]), (4, b), (5, c), (5, c), (0, [0.0, 0.99, 0.01])]
    found = near_duplicate_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA))
    expected = [(0, 2, 0), (1, 2, 0), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 2, 0), (5, 1, 5), (5, 1, 5)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == expected


def test_a_repeated_query_is_answered_once_and_in_full(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(6).tolist(), 0) for i in range(40)]
    rows += [rows[0], rows[0], (10, rng.standard_normal(6).tolist(), 0), rows[7]]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = search(build_index(vectors), vectors.where("vec_id in (0, 10)"), k=5).collect()
    whole = [(i, np.floor(1024 * np.float32(v).astype(float)).astype(int)) for i, v, _ in rows]
    expected = []
    for q, query in {(i, tuple(v)) for i, v in whole if i in (0, 10)}:
        best = sorted((-int(np.dot(query, v)), i) for i, v in whole if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(found) == 15


def test_a_section_without_a_length_is_empty(spark):
    docs = spark.createDataFrame([(1, "one two three", [4, None, -3, 4]), (2, "one", [None])], "doc_id long, text string, parts array<int>")
    found = [(r.doc_id, r.begin, r.end, r.n_tokens > 0) for r in section_tokens(docs, "parts").orderBy("doc_id", "section").collect()]
    assert found == [(1, 0, 4, True), (1, 4, 4, False), (1, 4, 4, False), (1, 4, 8, True), (1, 8, 13, True), (2, 0, 0, False), (2, 0, 3, True)]


def test_memory_does_not_grow_with_the_length_of_words():
    """Sentences of 300 characters without a space, as in Chinese; made up for the test."""
    rng, description = random.Random(1), read_tokenizer(None)
    sentences = lambda: {"".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)) for _ in range(100)}
    for known in (WordTokens(description, spans=True, capacity=10_000), PairIndexTokenizer(description, capacity=10_000)):
        for _ in range(12):
            words = sentences()
            known.learn(words)
            assert words <= known.ids.keys()
            assert sum(map(len, known.ids)) <= 2 * 10_000 * CHARACTERS_A_WORD


def test_a_worker_forgets_words_that_no_task_uses(monkeypatch):
    monkeypatch.setattr(word_tokens, "KEPT", 0.3)
    description = read_tokenizer(None)
    with word_tokens.word_tokens(description) as known:
        known.learn({"first"})
        learnt = weakref.ref(known)
        time.sleep(0.5)  # a task may take longer
    with word_tokens.word_tokens(description) as known:
        assert known is learnt() and "first" in known.ids
    del known
    ends = time.time() + 10
    while learnt() and time.time() < ends:
        time.sleep(0.05)
    assert learnt() is None

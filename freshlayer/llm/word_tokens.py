"""Token ids of whole texts by the ``tokenizers`` library, a word at a time.

For a tokenizer that drops white space, the ids of a text are those of its words
end to end.  A task therefore encodes each distinct word once, many at a time, and
puts texts together from the words' ids; the result equals encoding the whole text.
"""

from __future__ import annotations

import json
import os
import string
import threading
from collections.abc import Callable
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

PUNCTUATION = string.punctuation
# What is kept of words may take as much memory as if each had so many characters.
CHARACTERS_A_WORD = 12
# Seconds for which a Python worker keeps what it has learnt without a task that uses it.
KEPT = 5.0


def read_tokenizer(path: str | None) -> str:
    """The tokenizer's description, read where the job is built: executors need no file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def load(description: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTokens:
    """Ids of words and, if asked for, the characters that each id stands for.

    ``ids`` has each word's ids as little-endian unsigned 32-bit integers, ``spans``
    a begin and an end in the word for each of them (32-bit).  Both hold up to
    ``capacity`` words and ``CHARACTERS_A_WORD`` characters for each, then start anew: where text
    has no spaces, a whole sentence is a word."""

    def __init__(self, description: str, spans: bool = False, capacity: int = 1_200_000):
        self.tokenizer, self.capacity, self.with_spans = load(description), capacity, spans
        self.ids: dict[str, bytes] = {"": b""}
        self.spans: dict[str, bytes] = {"": b""}
        self.characters = 0
        suffix = json.loads(description)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" ab \n\tab  ") != ids("ab") * 2:
            raise ValueError("the tokenizer keeps white space, so words can't be encoded apart")

    def learn(self, words: set[str], together: int = 500) -> None:
        """Encode the words not known yet.

        Most are letters with punctuation behind: the letters are encoded ``together``
        with other such words, and the punctuation once for all words."""
        new = [w for w in words if w not in self.ids]
        self.characters += sum(map(len, new))
        if len(self.ids) + len(new) > self.capacity or self.characters > self.capacity * CHARACTERS_A_WORD:
            self.ids, self.spans = {"": b""}, {"": b""}
            new = [w for w in words if w]
            self.characters = sum(map(len, new))
        stems = [w.rstrip(PUNCTUATION) for w in new]
        letters = list({s for s in stems if s.isalpha() and s not in self.ids})
        self._encode([letters[i : i + together] for i in range(0, len(letters), together)])
        tails = {w[len(s) :] for w, s in zip(new, stems) if s in self.ids} - self.ids.keys()
        self._encode([[w] for w in tails] + [[w] for w, s in zip(new, stems) if s not in self.ids])
        for word, stem in zip(new, stems):
            if word not in self.ids:
                tail = word[len(stem) :]
                self.ids[word] = self.ids[stem] + self.ids[tail]
                if self.with_spans:
                    moved = np.frombuffer(self.spans[tail], np.int32) + np.int32(len(stem))
                    self.spans[word] = self.spans[stem] + moved.tobytes()

    def _encode(self, groups: list[list[str]]) -> None:
        """Learn groups of words; those of a group of several are all letters."""
        encode = self.tokenizer.encode_batch if self.with_spans else self.tokenizer.encode_batch_fast
        for i in range(0, len(groups), 50):
            part = groups[i : i + 50]
            for group, e in zip(part, encode([" ".join(g) for g in part], add_special_tokens=False)):
                ids = np.array(e.ids, "<u4")
                ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(group) > 1 else np.array([len(ids)])
                if len(ends) != len(group):  # letters that the tokenizer splits: one at a time
                    self._encode([[w] for w in group])
                    continue
                data, cut = ids.tobytes(), [0, *(ends * 4).tolist()]
                self.ids.update((w, data[a:b]) for w, a, b in zip(group, cut, cut[1:]))
                if self.with_spans:
                    begins = np.cumsum([0] + [len(w) + 1 for w in group[:-1]])
                    spans = np.array(e.offsets, np.int32).reshape(-1, 2)
                    spans -= np.repeat(begins, np.diff(cut) // 4).astype(np.int32)[:, None]
                    data = spans.tobytes()
                    self.spans.update((w, data[2 * a : 2 * b]) for w, a, b in zip(group, cut, cut[1:]))


def lent(cached: Callable) -> Callable[..., AbstractContextManager]:
    """``cached``, a function with an ``lru_cache``, for use in a ``with`` statement.

    A Python worker outlives its stage, so what one task has learnt serves the next.  The
    cache is emptied ``KEPT`` seconds after the last use: the stages that follow need the
    memory, hundreds of MB in each worker."""
    users, timer, lock = 0, None, threading.Lock()

    def forget() -> None:
        with lock:
            if not users:
                cached.cache_clear()

    @contextmanager
    @wraps(cached)  # its name, by which tasks find it
    def lend(*args, **kwargs):
        nonlocal users, timer
        with lock:
            users += 1
            if timer:
                timer.cancel()
        try:
            yield cached(*args, **kwargs)
        finally:
            with lock:
                users -= 1
                timer = threading.Timer(KEPT, forget)
                timer.daemon = True  # a worker may end before
                timer.start()

    return lend


@lent
@lru_cache(maxsize=2)
def word_tokens(description: str, spans: bool = False) -> WordTokens:
    """One per Python worker."""
    return WordTokens(description, spans)


def split_texts(texts: pa.Array, most: int = 4_000_000):
    """Groups of whole texts of about ``most`` characters: each text's words, with an
    empty word between two white-space characters (null: one empty word)."""
    group, size = [], 0
    for text in texts.to_pylist():
        text = text or ""
        for other in "\n\t\r\v\f":
            text = text.replace(other, " ")
        group.append(text.split(" "))
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group

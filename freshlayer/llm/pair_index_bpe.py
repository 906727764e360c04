"""Byte-pair encoding with an index of where each pair occurs.

Instead of merging word by word, a task lays the distinct words of many texts end to
end and maps each pair of neighbouring symbols to all its positions.  Merges are then
applied in ascending rank, each at all its positions at once, and the lists of the
pairs that appear beside the merged symbols are extended.  Ranks without positions are
never looked at.  Every word ends up as if merged alone, since a learnt merge can only
make pairs of higher rank; that is checked when a vocabulary is loaded.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from freshlayer.llm.storage import without
from freshlayer.llm.word_tokens import CHARACTERS_A_WORD, PUNCTUATION, lent, load, read_tokenizer, split_texts


def _byte_characters() -> list[str]:
    """The characters that byte-level vocabularies write for the bytes 0 to 255: printable
    ones for themselves, the others in order from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


BYTE_CHARACTERS = _byte_characters()
# Latin letters that lower-casing and composition turn into single letters.
LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įĲ-ɏ]+\Z")


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


class PairMerges:
    """The merges of a vocabulary, applied to many words together."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.size = np.int64(max(vocabulary.values()) + 1)
        ids = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left, self.right, self.made = ids.T
        made_at = np.full(self.size, -1)
        made_at[self.made[::-1]] = np.arange(len(ids))[::-1]
        if (np.maximum(made_at[self.left], made_at[self.right]) >= np.arange(len(ids))).any():
            raise ValueError("a merge uses a symbol that only a later merge makes")
        pairs = self.left * self.size + self.right
        self.rank_of = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_of]
        # Ids of single bytes, within a word and at its end.
        self.inner = np.array([vocabulary[c] for c in BYTE_CHARACTERS])
        self.final = np.array([vocabulary[c + suffix] for c in BYTE_CHARACTERS])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 if they never merge."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each word has; no word is empty."""
        lengths = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer(b"".join(words), np.uint8)
        n, ends = len(codes), np.cumsum(lengths)
        symbol = self.inner[codes]
        symbol[ends - 1] = self.final[codes[ends - 1]]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = -1
        before[ends - lengths] = -1

        places: dict[int, list[np.ndarray]] = {}

        def index(at: np.ndarray) -> list[int]:
            """Enter the pairs that begin at these positions; returns ranks that had none."""
            rank = self.ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return []
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cut = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
            new = []
            for r, a, b in zip(rank[cut].tolist(), cut, [*cut[1:], len(at)]):
                if r in places:
                    places[r].append(at[a:b])
                else:
                    places[r] = [at[a:b]]
                    new.append(r)
            return new

        active = index(np.flatnonzero(after >= 0))
        heapify(active)
        while active:
            rank = heappop(active)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else _distinct(np.concatenate(found))
            left, right = self.left[rank], self.right[rank]
            at = at[symbol[at] == left]
            following = after[at]
            here = (following >= 0) & (symbol[following] == right)
            at, following = at[here], following[here]
            if left == right and len(at) > 1:  # of overlapping pairs, every other one from the left
                new_run = np.append(True, following[:-1] != at[1:])
                place = np.arange(len(at))
                even = (place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0
                at, following = at[even], following[even]
            if not len(at):
                continue
            symbol[at], symbol[following] = self.made[rank], -1
            then = after[following]
            after[at] = then
            inside = then >= 0
            before[then[inside]] = at[inside]
            behind = before[at]
            for r in index(_distinct(np.concatenate([behind[behind >= 0], at[inside]]))):
                heappush(active, r)
        left_over = symbol >= 0
        total = np.append(0, np.cumsum(left_over))
        return symbol[left_over].astype("<u4"), total[ends] - total[ends - lengths]


class PairIndexTokenizer:
    """Ids and, if asked for, decoded texts of words; up to ``capacity`` words are kept,
    and ``CHARACTERS_A_WORD`` characters for each: without spaces, a whole sentence is a word.

    ``ids`` has each word's ids as little-endian unsigned 32-bit integers, ``decoded``
    the tokens' texts, a space behind each.  Rare characters are normalised and split
    into letters, digits and punctuation by the tokenizer's own description; merging
    and decoding are done here."""

    def __init__(self, description: str, decoding: bool = True, capacity: int = 500_000):
        model = json.loads(description)["model"]
        self.tokenizer, self.decoding, self.capacity = load(description), decoding, capacity
        self.merges = PairMerges(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
        self.tokens = {i: t.encode() + b" " for t, i in self.tokenizer.get_vocab().items()}
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.to_bytes = {ord(c): b for b, c in enumerate(BYTE_CHARACTERS)}
        self.ids: dict[str, bytes] = {"": b""}
        self.decoded: dict[str, bytes] = {"": b""}
        self.characters = 0

    def decode(self, ids: list[int]) -> bytes:
        """The tokens' texts in UTF-8, a space between two."""
        return b"".join([self.tokens[i] for i in ids])[:-1]

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet: most are letters with punctuation behind, and
        each run of letters and each punctuation is encoded once."""
        new = [w for w in words if w not in self.ids]
        self.characters += sum(map(len, new))
        if len(self.ids) + len(new) > self.capacity or self.characters > self.capacity * CHARACTERS_A_WORD:
            self.ids, self.decoded = {"": b""}, {"": b""}
            new = [w for w in words if w]
            self.characters = sum(map(len, new))
        stems = [w.rstrip(PUNCTUATION) for w in new]
        plain = [(w, s.lower(), w[len(s) :]) for w, s in zip(new, stems) if LETTERS.match(s)]
        odd = {w for w, s in zip(new, stems) if not LETTERS.match(s)} | {tail for _, _, tail in plain}
        odd = {w: self._parts(w) for w in odd - self.ids.keys()}
        parts = list({s.encode() for _, s, _ in plain}.union(*odd.values()) - self.special.keys())
        ids, counts = self.merges.encode(parts) if parts else (np.empty(0, "<u4"), np.empty(0, np.int64))
        data, cut = ids.tobytes(), np.append(0, np.cumsum(4 * counts)).tolist()
        known = {part: data[a:b] for part, a, b in zip(parts, cut, cut[1:])}
        known |= {mark: np.uint32(i).tobytes() for mark, i in self.special.items()}
        for word, found in odd.items():
            self.ids[word] = b"".join([known[p] for p in found])
        self.ids.update([(word, known[s.encode()] + self.ids[tail]) for word, s, tail in plain])
        if self.decoding:
            tokens, listed = self.tokens, ids.tolist()
            texts = {part: b"".join([tokens[i] for i in listed[a // 4 : b // 4]]) for part, a, b in zip(parts, cut, cut[1:])}
            texts |= {mark: tokens[i] for mark, i in self.special.items()}
            for word, found in odd.items():
                self.decoded[word] = b"".join([texts[p] for p in found])
            self.decoded.update([(word, texts[s.encode()] + self.decoded[tail]) for word, s, tail in plain])

    def _parts(self, word: str) -> list[bytes | str]:
        """What merges stay within, in UTF-8; special tokens as strings."""
        found: list[bytes | str] = []
        for piece in self.marks.split(word) if self.special else [word]:
            if piece in self.special:
                found.append(piece)
            elif piece:
                split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))
                found += [bytes([self.to_bytes[ord(c)] for c in part]) for part, _ in split]
        return found


@lent
@lru_cache(maxsize=1)
def pair_index_tokenizer(description: str, decoding: bool = True) -> PairIndexTokenizer:
    """One per Python worker."""
    return PairIndexTokenizer(description, decoding)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each text's ids and what they decode to, as counts and digests.

    Returns all columns of ``docs`` but ``text``, and ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8), which replace columns of those names.  A null text is
    empty.  ``tokenizer``: the description of a byte-pair vocabulary with word ends
    that drops white space; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    made = ("n_tokens", "ids_sha256", "decoded_sha256")
    docs = without(docs, *made)
    names = [c for c in docs.columns if c.lower() != "text"]
    description = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with pair_index_tokenizer(description.value) as known:
            for batch in batches:
                counts, ids_digests, text_digests = [], [], []
                for group in split_texts(batch.column("text")):
                    known.learn(set().union(*group))
                    for words in group:
                        ids = b"".join(map(known.ids.__getitem__, words))
                        counts.append(len(ids) // 4)
                        ids_digests.append(hashlib.sha256(ids).hexdigest())
                        text_digests.append(hashlib.sha256(b"".join(map(known.decoded.__getitem__, words))[:-1]).hexdigest())
                columns = {c: batch.column(c) for c in names}
                yield pa.RecordBatch.from_pydict(columns | dict(zip(made, (pa.array(counts, pa.int64()), ids_digests, text_digests))))

    schema = StructType([f for f in docs.schema.fields if f.name in names] + [
        StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())
    ])
    return docs.mapInArrow(digest, schema)

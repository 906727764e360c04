"""Token counts of the sections of documents.

Counting the tokens of each section apart would tokenise text that the model never
sees that way.  Here every document has the tokens of its whole text, each distinct word
being encoded once (see ``word_tokens``); the character spans of its tokens are then joined with those of its sections, and a token that crosses a
section's edge is allocated by a stated rule:

* ``"begin"``: to the section that holds its first character;
* ``"most"``: to the section that holds most of its characters, the first of equals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlayer.llm.word_tokens import read_tokenizer, split_texts, word_tokens

RULES = ("begin", "most")


def attribute(tokens: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens each section gets, and last how many lie outside all sections.

    Both are rows of begin and end, in order; sections do not overlap."""
    begin, end = tokens[:, 0], tokens[:, 1]
    count = len(sections)
    if not count:
        return np.array([len(tokens)])
    first = np.searchsorted(sections[:, 1], begin, "right")  # the first section that ends after the token begins
    own = np.minimum(first, count - 1)
    if rule == "begin":
        chosen = np.where((first < count) & (sections[own, 0] <= begin), first, count)
    else:
        chosen, most = np.full(len(tokens), count), np.zeros(len(tokens), np.int64)
        at, live = first.copy(), np.arange(len(tokens))
        while len(live := live[at[live] < count]):
            held = np.minimum(end[live], sections[at[live], 1]) - np.maximum(begin[live], sections[at[live], 0])
            live, held = live[held > 0], held[held > 0]
            better = held > most[live]
            chosen[live[better]], most[live[better]] = at[live[better]], held[better]
            at[live] += 1
    return np.bincount(chosen, minlength=count + 1)


def section_tokens(docs: DataFrame, sections: str, rule: str = "begin", tokenizer: str | None = None) -> DataFrame:
    """``doc_id, section, begin, end, n_tokens``: the tokens of each section of each text.

    ``sections`` names a column of ``docs`` with an array of sections' lengths in
    characters, from the text's beginning on, without gaps (null: the text is one
    section; a null or negative length counts as 0).  Characters behind the last one belong to a section of their own, so the
    counts of a document always add up to its tokens.  A null text is empty and has one
    empty section.  Repeated rows give repeated results.  ``tokenizer``: a file of the
    tokenizers library, one that drops white space; by default ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    description = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_tokens(description.value, True) as known:
            for batch in batches:
                row, lengths = 0, batch.column(2).to_pylist()
                for group in split_texts(batch.column(1)):
                    known.learn(set().union(*group))
                    rows, edges, counts = [], [], []
                    for words in group:
                        parts = [known.spans[w] for w in words]
                        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
                        tokens = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2).astype(np.int64)
                        each = np.fromiter(map(len, parts), np.int64, len(parts)) // 8
                        tokens += np.repeat(np.cumsum(sizes) - sizes, each)[:, None]
                        total = int(sizes.sum()) - 1
                        ends = np.minimum(np.cumsum(np.array(lengths[row] or [total], np.int64)), total)
                        if ends[-1] < total:
                            ends = np.append(ends, total)
                        spans = np.stack([np.append(0, ends[:-1]), ends], 1)
                        rows.append(np.full(len(spans), row))
                        edges.append(spans)
                        counts.append(attribute(tokens, spans, rule)[:-1])
                        row += 1
                    section = np.concatenate([np.arange(len(x)) for x in counts])
                    span = np.concatenate(edges)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column(0).take(pa.array(np.concatenate(rows))), "section": pa.array(section, pa.int32()),
                        "begin": span[:, 0].copy(), "end": span[:, 1].copy(), "n_tokens": pa.array(np.concatenate(counts), pa.int64()),
                    })

    lengths = F.transform(F.col(sections).cast("array<int>"), lambda n: F.greatest(n, F.lit(0)))  # skips null
    return docs.select("doc_id", "text", lengths).mapInArrow(
        count, "doc_id long, section int, begin long, end long, n_tokens long"
    )


def line_lengths(text: str) -> F.Column:
    """The lengths of a text's lines, each with its line break, as sections."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.length(line) + 1)

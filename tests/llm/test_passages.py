"""Passages known from earlier documents, against a plain comparison of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm.fmindex import FMIndex
from ledgerlens.llm.passages import without_known_passages

SCHEMA = "doc_id long, text string, doc string, version int"


def plain(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    windows = lambda words: ((i, tuple(words[i : i + length])) for i in range(len(words) - length + 1))
    order = lambda doc_id: -1 if doc_id is None else doc_id
    for doc_id, words in split:
        for _, window in windows(words):
            first[window] = min(first.get(window, order(doc_id)), order(doc_id))
    found = []
    for doc_id, words in split:
        gone = {j for i, window in windows(words) if first[window] < order(doc_id) for j in range(i, i + length)}
        found.append((order(doc_id), len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return sorted(found)


def removed(docs, **options) -> list[tuple]:
    rows = without_known_passages(docs, **options).collect()
    order = lambda doc_id: -1 if doc_id is None else doc_id
    return sorted((order(r.doc_id), r.n_words, sum(b - a for a, b in zip(r.starts, r.ends)), r.kept) for r in rows)


@pytest.mark.parametrize("shard_segments", [20_000, 6])
def test_removed_words_equal_a_plain_comparison(spark, shard_segments):
    """The small shards also take the way for anchors with very many segments around them."""
    random.seed(3)
    words = ["a", "b", "ä", "the", "of", "x y", "end."]
    text = lambda n: random.choice([" ", "\n", "  "]).join(random.choices(words, k=n))
    quoted = text(9)
    rows = [(i, f"{text(random.randrange(9))} {quoted} {text(random.randrange(9))}", "x", 1) for i in range(40)]
    rows += [(i, text(random.randrange(30)), "x", 1) for i in range(40, 80)]
    rows += [(90, None, None, None), (91, "", "x", 1), (None, rows[3][1], "x", 1), rows[7], (92, text(5000), "x", 1), (93, "".join(words * 300), "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert removed(docs, length=5, core=2, shard_segments=shard_segments) == plain(rows, 5)


def test_an_empty_table_gives_an_empty_result(spark):
    assert without_known_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_the_index_finds_every_place_of_a_pattern():
    random_ = np.random.default_rng(5)
    for _ in range(50):
        lengths = random_.integers(1, 9, size=random_.integers(1, 12))
        symbols = random_.integers(0, random_.integers(1, 5), size=lengths.sum())
        starts = np.cumsum(lengths) - lengths
        sequences = [tuple(symbols[a : a + n]) for a, n in zip(starts, lengths)]
        index = FMIndex(symbols, lengths)
        patterns = random_.integers(0, symbols.max() + 1, size=(20, 3))
        for pattern, low, high in zip(patterns, *index.intervals(patterns)):
            places = [i for i, s in enumerate(sequences) for j in range(len(s) - 2) if s[j : j + 3] == tuple(pattern)]
            assert sorted(index.sequence[low:high]) == places

"""Repetition rules from a suffix array over the words of each text.

Suffixes are sorted by prefix doubling: ranks by the first word, then by the
first two, four and so on, where only suffixes that still tie are sorted again.
Neighbours in that order with a long common prefix are the occurrences of a
maximal repeated substring.  The union of their spans is what repeats, and the
longest common prefix is the longest repeat.  Many texts are sorted in one
array; the text a word stands in is part of the word, so nothing matches across
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"
)
SYMBOLS = b"#*$%&|<>"
WHITE = " \t\n\r\x0b\x0c"
#: Words sorted in one suffix array; a longer text has an array of its own.
ARRAY_WORDS = 250_000


def longest_repeats(words: np.ndarray, at_least: int) -> np.ndarray:
    """For each position, how many words from there on stand elsewhere too; 0 below ``at_least``."""
    n = len(words)
    _, first, sizes = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[first]  # the number of suffixes before the group of ties
    tied = np.flatnonzero(sizes[first] > 1)
    levels, length = [np.append(rank, -1)], 1
    while len(tied):
        after = np.minimum(tied + length, n)
        key = levels[-1][tied] * (n + 1) + levels[-1][after] + 1
        order = np.argsort(key, kind="stable")
        key, tied = key[order], tied[order]
        here, group = np.arange(len(tied)), levels[-1][tied]
        new = np.append(True, key[1:] != key[:-1])
        start = np.maximum.accumulate(np.where(new, here, 0))
        group_start = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), here, 0))
        rank = levels[-1].copy()
        rank[tied] = group + start - group_start
        levels.append(rank)
        length *= 2
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
    order = np.empty(n, np.int64)
    order[levels[-1][:-1]] = np.arange(n)
    left, right = order[:-1], order[1:]
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in reversed(levels):
        length_here = 1 << (len(levels) - 1)
        levels.pop()
        same = level[np.minimum(left + common, n)] == level[np.minimum(right + common, n)]
        common += length_here * same
    common[common < at_least] = 0
    longest = np.zeros(n, np.int64)
    longest[right] = common
    longest[left] = np.maximum(longest[left], common)
    return longest


def _measured(texts: list[str], split: list[list[bytes]], window: int) -> list[tuple]:
    counts = np.array([len(words) for words in split])
    total = int(counts.sum())
    covered, longest = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if total:
        text_of = np.repeat(np.arange(len(texts)), counts)
        codes, known = pd.factorize(np.array([w for words in split for w in words], object))
        reach = longest_repeats(text_of * len(known) + codes, window)
        starts = np.flatnonzero(reach)
        change = np.zeros(total + 1, np.int64)
        change[starts] += 1
        np.subtract.at(change, starts + reach[starts], 1)
        covered = np.bincount(text_of, np.cumsum(change[:-1]) > 0, len(texts)).astype(np.int64)
        np.maximum.at(longest, text_of[starts], reach[starts])
    rows = []
    for text, n_words, n_covered, n_longest in zip(texts, counts, covered, longest, strict=True):
        raw = text.encode()
        white = len(raw) - len(raw.translate(None, WHITE.encode()))
        lines = [line for line in text.split("\n") if line.strip(WHITE)]
        rows.append((
            n_words, len(text) - white, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), n_covered, n_longest,
        ))
    return rows


def repetition(text: Column | str, window: int = 5) -> Column:
    """A struct of counts over a whole text; a null text has no words.

    ``n_repeat_words`` are the words in repeats of ``window`` words or more,
    the first occurrence included, and ``longest_repeat`` is the longest one.
    """
    columns = [c.split()[0] for c in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts, split, size = [], [], [], 0
            for text in batch:
                texts.append(text or "")
                split.append(texts[-1].encode().split())
                size += len(split[-1])
                if size >= ARRAY_WORDS:
                    rows += _measured(texts, split, window)
                    texts, split, size = [], [], 0
            rows += _measured(texts, split, window)
            yield pd.DataFrame(rows, columns=columns, dtype="int64")

    return run.asNondeterministic()(text)


def too_repetitive(measures: Column, max_covered: float, max_longest: int) -> Column:
    """Whether repeats cover more than a fraction of the words, or one of them is too long."""
    return (measures["n_repeat_words"] > max_covered * measures["n_words"]) | (measures["longest_repeat"] > max_longest)

"""Benchmark items found in documents, by ranked search and an overlap check.

Test items are indexed in segments, with BM25 weights as shares of what a
segment scores against itself, so that one threshold fits all.  Every passage
of every document is a query.  Block-max WAND returns all segments above the
threshold: lists of items are walked in step, and a segment is only scored if
the largest weights of the blocks around it could reach the threshold.  Most
passages need no walk, as the largest weights of their words in any one range
of segments, added up for all ranges at once, stay below the threshold.  Words
in so many items that together they cannot decide are left out of the walk and
added to the score at the end.  An item found this way counts if most of its
five-word shingles, and most words of its answer, stand in the document.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of a passage, and from one passage to the next.  A segment fits into the overlap.
PASSAGE, STEP = 128, 64
#: Share of its own score at which a segment is looked at.
THRESHOLD = 0.6
#: Share of a segment's score that words left out of the walk may make up.
COMMON_SHARE = 0.3
K1, B, BLOCK = 1.2, 0.75, 8
#: Ranges of segments for which a passage is judged before the walk, and what rounding may take off such a sum.
RANGES, ROUNDING = 64, 1e-3
SHINGLE, SIMILARITY = 5, 0.8
#: Items in one index, which bounds what is broadcast; more items take more indexes.
ITEMS_PER_INDEX = 20_000

MATCHES = "array<struct<item_id: bigint, score: double, overlap: double, answer_overlap: double>>"
#: ASCII punctuation becomes spaces; the bytes of other characters stay.
SIGNS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[str]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "surrogatepass").translate(SIGNS).decode("utf-8", "surrogatepass").split()


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    size = min(SHINGLE, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


class Postings:
    """The segments that hold a word, in order, with weights and the largest weight of each block."""

    def __init__(self, weights: list[tuple[int, float]]) -> None:
        self.segments = [s for s, _ in weights]
        self.weights = [w for _, w in weights]
        self.blocks = [max(self.weights[i : i + BLOCK]) for i in range(0, len(weights), BLOCK)]
        self.most = max(self.weights)


class ItemIndex:
    """Inverted index of items (item_id, question, answer)."""

    def __init__(self, items: list[tuple[int, str, str]]) -> None:
        self.items = []
        segments: list[tuple[int, Counter]] = []
        for item_id, question, answer in items:
            asked, answered = words_of(question), words_of(answer)
            if not asked and not answered:
                continue
            words = asked + answered
            for at in range(0, len(words), STEP):
                if at == 0 or len(words) - at >= STEP // 2:
                    segments.append((len(self.items), Counter(words[at : at + STEP])))
            self.items.append((item_id, shingles(words), set(answered or asked)))
        self.item_of = [item for item, _ in segments]
        seen = Counter(w for _, words in segments for w in words)
        mean = sum(c.total() for _, c in segments) / max(len(segments), 1)
        lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for number, (_, words) in enumerate(segments):
            size = K1 * (1 - B + B * words.total() / mean)
            weights = {w: math.log(1 + (len(segments) - seen[w] + 0.5) / (seen[w] + 0.5)) * n * (K1 + 1) / (n + size) for w, n in words.items()}
            whole = sum(weights.values())
            for word, weight in weights.items():
                lists[word].append((number, weight / whole))
        self.common: dict[str, dict[int, float]] = {}
        share: Counter = Counter()
        for word in sorted(lists, key=lambda w: (-seen[w], w)):
            if any(share[s] + w > COMMON_SHARE for s, w in lists[word]):
                break
            share.update(dict(lists[word]))
            self.common[word] = dict(lists[word])
        self.lists = {word: Postings(weights) for word, weights in lists.items() if word not in self.common}
        self.words = frozenset(self.lists)
        self.known = self.words | self.common.keys()
        self.row = {word: row for row, word in enumerate(self.lists)}
        self.ranges = np.zeros((len(self.lists), RANGES), np.float32)
        for row, postings in enumerate(self.lists.values()):
            np.maximum.at(self.ranges[row], np.array(postings.segments) * RANGES // len(segments), postings.weights)

    def search(self, passage: set[str], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All segments that score at least the threshold, with their scores."""
        least = threshold - COMMON_SHARE
        words, found = passage & self.words, []
        if self.ranges[[self.row[w] for w in words]].sum(axis=0).max() < least - ROUNDING:
            return found
        walk = [[p.segments[0], 0, p] for p in map(self.lists.__getitem__, words)]
        while True:
            walk.sort(key=itemgetter(0))
            bound, pivot = 0.0, -1
            for pivot, entry in enumerate(walk):
                bound += entry[2].most
                if bound >= least:
                    break
            else:
                return found
            segment = walk[pivot][0]
            while pivot + 1 < len(walk) and walk[pivot + 1][0] == segment:
                pivot += 1
            bound = 0.0
            for entry in walk[: pivot + 1]:
                entry[1] = bisect_left(entry[2].segments, segment, entry[1])
                if entry[1] < len(entry[2].segments):
                    bound += entry[2].blocks[entry[1] // BLOCK]
            if bound >= least:
                score = sum(e[2].weights[e[1]] for e in walk[: pivot + 1] if e[1] < len(e[2].segments) and e[2].segments[e[1]] == segment)
                if score >= least:
                    score += sum(self.common[w].get(segment, 0.0) for w in passage & self.common.keys())
                    if score >= threshold:
                        found.append((segment, score))
            for entry in walk[: pivot + 1]:
                entry[1] = bisect_left(entry[2].segments, segment + 1, entry[1])
                entry[0] = entry[2].segments[entry[1]] if entry[1] < len(entry[2].segments) else -1
            walk = [entry for entry in walk if entry[0] >= 0]

    def matches(self, text: str) -> list[dict]:
        """Items that a whole text holds."""
        words, best = words_of(text), {}
        steps = [self.known.intersection(words[at : at + STEP]) for at in range(0, len(words), STEP)]
        for first in range(max(len(steps) - PASSAGE // STEP + 1, 1)):
            for segment, score in self.search(set().union(*steps[first : first + PASSAGE // STEP])):
                item = self.item_of[segment]
                best[item] = max(score, best.get(item, 0.0))
        if not best:
            return []
        found, there, held = [], set(words), {size: set(zip(*(words[i:] for i in range(size)))) for size in {len(next(iter(self.items[i][1]))) for i in best}}
        for item, score in best.items():
            item_id, parts, answer = self.items[item]
            overlap = len(parts & held[len(next(iter(parts)))]) / len(parts)
            answered = len(answer & there) / len(answer)
            if overlap >= SIMILARITY and answered >= SIMILARITY:
                found.append({"item_id": item_id, "score": score, "overlap": overlap, "answer_overlap": answered})
        return sorted(found, key=lambda m: m["item_id"])


def question_and_answer(text: str) -> tuple[str, str]:
    """An item without separate fields: its last quarter, five words at least, is taken for the answer."""
    words = text.split()
    cut = max(0, len(words) - max(SHINGLE, len(words) // 4))
    return " ".join(words[:cut]), " ".join(words[cut:])


def item_matches(spark: SparkSession, text: Column | str, items: DataFrame) -> Column:
    """The benchmark items (item_id, text) that each text holds; none for a null text.

    Null and empty items match nothing, and repeated items are found once each.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("long"), "text")
    parts = -(-items.count() // ITEMS_PER_INDEX)
    found = F.array().cast(MATCHES)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().orderBy("item_id", "text")
        index = ItemIndex([(row["item_id"], *question_and_answer(row["text"])) for row in chosen.collect()])
        found = F.concat(found, _search(spark.sparkContext.broadcast(index))(text))
    return found


def _search(shared):
    @F.pandas_udf(MATCHES)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.matches(t) if t else [] for t in texts], dtype=object)

    return run.asNondeterministic()

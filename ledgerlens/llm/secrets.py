"""Credentials in texts, by fixed patterns and by learned formats.

The patterns find assignments to telling names, access keys and long
hexadecimal strings.  What they find also serves as labelled examples: for each
kind, the values form a prefix tree whose states are merged wherever their
continuations are statistically compatible, which leaves a small probabilistic
automaton of the format.  Another automaton learns what other long tokens look
like.  Every long token outside the patterns' spans is scored by how much
likelier a credential format makes it, sign by sign, and reported as
``learned`` above a threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
TOKENS = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Distinct values of each kind that an automaton is learned from at most, drawn by their hash.
MAX_EXAMPLES = 1500
#: Natural-log likelihood gain for each sign from which a token counts as a credential.
MIN_GAIN = 1.0

SPANS = "array<struct<kind: string, start: int, end: int>>"
OTHER = "other"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, value) of everything the patterns find, in order."""
    found = []
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                found.append((m.start(), 0, m.end(), m[1]))
    for token in TOKENS.finditer(text):  # the other two kinds lie within such tokens
        at, value = token.start(), token[0]
        if "AKIA" in value:
            found += ((at + m.start(), 1, at + m.end(), m[0]) for m in ACCESS.finditer(value) if len(m[0]) >= 20)
        found += ((at + m.start(), 2, at + m.end(), m[0]) for m in HEX.finditer(value))
    return sorted(found)


def other_tokens(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[re.Match]:
    """Long tokens that no pattern's span touches; ``spans`` are sorted."""
    at = reached = 0
    for token in TOKENS.finditer(text):
        while at < len(spans) and spans[at][0] < token.end():
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= token.start():
            yield token


class FormatAutomaton:
    """A probabilistic automaton inferred from examples by merging compatible states."""

    def __init__(self, examples: list[str], confidence: float = 0.05) -> None:
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._next: list[dict[str, int]] = [{}]
        self._count: list[Counter] = [Counter()]  # the end of a value counts under the empty sign
        for value in examples:
            state = 0
            for sign in value:
                self._count[state][sign] += 1
                if sign not in self._next[state]:
                    self._next[state][sign] = len(self._next)
                    self._next.append({})
                    self._count.append(Counter())
                state = self._next[state][sign]
            self._count[state][""] += 1
        self._merge()
        self._log = [
            {sign: math.log((n + 0.01) / (sum(counts.values()) + 0.7)) for sign, n in counts.items()} for counts in self._count
        ]

    def _differ(self, a: Counter, b: Counter) -> bool:
        """Whether two states' next signs differ by more than chance allows."""
        m, n = a.total(), b.total()
        limit = self._bound * (m**-0.5 + n**-0.5) if m and n else 2.0
        return limit < 1 and any(abs(a[s] / m - b[s] / n) > limit for s in a.keys() | b.keys())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(self._count[a], self._count[b]):
                return False
            pairs += ((self._next[a][s], self._next[b][s]) for s in self._next[a].keys() & self._next[b].keys())
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the tree below a state to another state and its successors."""
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            self._count[into].update(self._count[tree])
            for sign, below in self._next[tree].items():
                if sign in self._next[into]:
                    pairs.append((self._next[into][sign], below))
                else:
                    self._next[into][sign] = below

    def _merge(self) -> None:
        kept, at = [0], 0
        while at < len(kept):
            state = kept[at]
            for sign in sorted(self._next[state]):
                below = self._next[state][sign]
                if below in kept:
                    continue
                match = next((k for k in kept if self._compatible(k, below)), None)
                if match is None:
                    kept.append(below)
                else:
                    self._next[state][sign] = match
                    self._fold(match, below)
                    at = -1  # folding may have added successors to any kept state
                    break
            at += 1

    def score(self, value: str) -> float:
        """Mean log likelihood for each sign; an unknown sign starts the format anew."""
        state, total = 0, 0.0
        for sign in value:
            total += self._log[state].get(sign, -9.0)
            state = self._next[state].get(sign, 0)
        return total / max(len(value), 1)


def learn_formats(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> dict[str, FormatAutomaton]:
    """Automata of the patterns' finds in all texts and of the other long tokens."""

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text in batch["text"]:
                spans = pattern_spans(text)
                found |= {(KINDS[kind], value) for _, kind, _, value in spans}
                found |= {(OTHER, token[0]) for token in other_tokens(text, spans)}
            yield pd.DataFrame(sorted(found), columns=["kind", "value"])

    texts = docs.where("text is not null").select("text")
    distinct = written(docs.sparkSession, texts.mapInPandas(values, "kind string, value string").distinct(), "secrets")
    learned = {}
    for kind in (*KINDS[:3], OTHER):
        rows = distinct.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples)
        examples = [row["value"] for row in rows.select("value").collect()]
        if examples:
            learned[kind] = FormatAutomaton(examples)
    return learned


def all_spans(text: str, formats: dict[str, FormatAutomaton], min_gain: float = MIN_GAIN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential of a text, by start and then by kind."""
    spans = pattern_spans(text)
    found = [(start, kind, end) for start, kind, end, _ in spans]
    known = [automaton for kind, automaton in formats.items() if kind != OTHER]
    if known and OTHER in formats:
        for token in other_tokens(text, spans):
            if max(a.score(token[0]) for a in known) - formats[OTHER].score(token[0]) >= min_gain:
                found.append((token.start(), 3, token.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def credentials(spark: SparkSession, text: Column | str, formats: dict[str, FormatAutomaton]) -> Column:
    """Spans of credentials in code points, ends excluded; none in a null text."""
    shared = spark.sparkContext.broadcast(formats)

    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        names = "kind", "start", "end"
        return pd.Series([[dict(zip(names, s)) for s in all_spans(t or "", shared.value)] for t in texts], dtype=object)

    return run.asNondeterministic()(text)


def redacted(spark: SparkSession, text: Column | str, formats: dict[str, FormatAutomaton], mark: str = "[credential]") -> Column:
    """The text with a mark in place of each credential; overlapping spans get one, a null text stays null."""
    shared = spark.sparkContext.broadcast(formats)

    def clean(text: str) -> str:
        parts, done = [], 0
        for _, start, end in all_spans(text, shared.value):
            if start >= done:
                parts += (text[done:start], mark)
            done = max(done, end)
        return "".join(parts) + text[done:]

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else clean(t) for t in texts], dtype=object)

    return run.asNondeterministic()(text)

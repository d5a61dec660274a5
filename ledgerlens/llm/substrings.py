"""Removal of long strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else.  Suffixes are compared only through prefix polynomial hashes, which give
the hash of any substring in one step, and the range of suffixes that share an
extension with others is found by searching on its ends:

1. Every string of ``length`` bytes contains an anchor, the substring of
   ``core`` bytes with the least hash in it, and equal strings have equal
   anchors in the same place.  So suffixes that start up to ``reach`` bytes
   before an anchor stand or fall together with it, and an anchor whose core is
   not repeated settles all of them.
2. For a range of suffixes, the bytes common to all their strings are looked up
   in the corpus, and so is the stretch that holds them all.  If the former is
   not repeated, no string in the range is; if the latter is, all are.
   Otherwise the range is split and searched again, down to single suffixes.

The hashes are merge-sorted by Spark's shuffle, which brings equal substrings
together.  Only counts are formed there, before and after the shuffle, so a
string that a third of all documents share costs no task more than any other.
Two independent hashes, 96 bits in all, must agree before strings count as
equal; a mismatch of the second is a collision of the first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import in_pieces, written

CORE = 128
#: Parts of a range that is split.
PARTS = 7
#: Suffixes hashed at once; longer texts are taken in overlapping pieces.
PIECE = 1 << 17
#: Anchors sent back together, and characters of text cut together.
ANCHORS_AT_ONCE, CHARACTERS_AT_ONCE = 1 << 15, 1 << 22
#: Bound of the broadcast table that keeps texts without work out of a shuffle.
BUCKETS = 1 << 18

TEXT_KEY = ["t1", "t2"]
HASHES = "c1 long, c2 int, c_start long, w1 long, w2 int, w_start long"
POSITIONS = "t1 long, t2 long, anchor long, low int, high int, many boolean, "


@cache
def _tables(size: int, which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers and inverse powers of an odd base."""
    random = np.random.default_rng(which)
    base = int(random.integers(1 << 62)) * 8 + 5
    powers = lambda b: np.cumprod(np.append(np.uint64(1), np.full(size, b % (1 << 64), np.uint64)))
    return random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1), powers(base), powers(pow(base, -1, 1 << 64))


class PrefixHashes:
    """Hashes of all substrings of some bytes, from those of its prefixes."""

    def __init__(self, data: bytes) -> None:
        self._signs = np.frombuffer(data, np.uint8)
        size = 1 << max(20, len(data).bit_length())
        self._tables = [_tables(size, which) for which in (1, 2)]
        self._sums: list[np.ndarray | None] = [None, None]

    def _hash(self, which: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        byte, power, inverse = self._tables[which]
        if self._sums[which] is None:
            self._sums[which] = np.append(np.uint64(0), np.cumsum(byte[self._signs] * power[: len(self._signs)]))
        sums = self._sums[which]
        value = (sums[end] - sums[start]) * inverse[start]
        return (value ^ (value >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)

    def rolling(self, size: int) -> np.ndarray:
        """The first hash of every substring of ``size`` bytes."""
        self._hash(0, np.zeros(1, int), np.zeros(1, int))
        sums, inverse = self._sums[0], self._tables[0][2]
        value = (sums[size:] - sums[:-size]) * inverse[: len(sums) - size]
        return (value ^ (value >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)

    def pairs(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both hashes of substrings, which also depend on their lengths."""
        first = self._hash(0, start, end) + (end - start).astype(np.uint64)
        return first.view(np.int64), (self._hash(1, start, end) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def anchors(hashes: PrefixHashes, first: int, suffixes: int, reach: int, core: int) -> np.ndarray:
    """Positions of the least core, the leftmost of equals, in the strings of the suffixes from ``first`` on."""
    width, place = reach + 1, np.uint64((1 << 20) - 1)
    cores = hashes.rolling(core)[first : first + suffixes + reach]
    cores = cores & ~place | np.arange(len(cores), dtype=np.uint64)
    blocks = np.append(cores, np.full(-len(cores) % width, ~np.uint64(0))).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(backward[:suffixes], forward[reach : reach + suffixes]) & place
    return np.unique(least[np.append(True, least[1:] != least[:-1])]).astype(np.int64) + first


def _range_hashes(hashes: PrefixHashes, zero: np.ndarray, offset: np.ndarray, low: np.ndarray, high: np.ndarray, end: np.ndarray, length: int, start: np.ndarray) -> dict:
    """Hashes for suffixes ``zero + low`` to ``zero + high``; ``offset`` turns positions into the text's own.

    ``start`` and ``end`` bound the bytes at hand; a stretch beyond them counts as starting at -1.
    """
    c1, c2 = hashes.pairs(zero + high, zero + low + length)
    fits = (zero + low >= start) & (zero + high + length <= end)
    w1, w2 = hashes.pairs(np.where(fits, zero + low, 0), np.where(fits, zero + high + length, 0))
    return {
        "c1": c1, "c2": c2, "c_start": zero + high + offset,
        "w1": w1, "w2": w2, "w_start": np.where(fits, zero + low + offset, -1),
    }


def anchor_frames(batch: pd.DataFrame, length: int, core: int) -> Iterator[pd.DataFrame]:
    """The ranges around all anchors of some texts, a bounded number of them at a time."""
    reach, rows = length - core, 0
    found: dict[str, list[np.ndarray]] = defaultdict(list)
    frame = lambda: pd.DataFrame({name: np.concatenate(parts) for name, parts in found.items()} | {"low": 0, "high": reach, "many": False})
    for t1, t2, text in zip(batch["t1"], batch["t2"], batch["text"], strict=True):
        data = text.encode()
        for first in range(0, len(data) - length + 1, PIECE):
            begin = max(0, first - reach)
            piece = data[begin : first + PIECE + reach + length]
            hashes = PrefixHashes(piece)
            at = anchors(hashes, first - begin, min(PIECE, len(data) - length + 1 - first), reach, core)
            if found and rows + len(at) > ANCHORS_AT_ONCE:
                yield frame()
                found.clear()
                rows = 0
            rows += len(at)
            ones = np.ones(len(at), np.int64)
            columns = _range_hashes(hashes, at - reach, ones * begin, 0 * ones, reach * ones, len(piece), length, 0)
            for name, values in ({"t1": ones * t1, "t2": ones * t2, "anchor": at + begin} | columns).items():
                found[name].append(values)
    if found:
        yield frame()


def _anchor_ranges(texts: DataFrame, length: int, core: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from anchor_frames(batch, length, core)

    return texts.mapInPandas(find, POSITIONS + HASHES)


def _repeated(ranges: DataFrame, kind: str) -> DataFrame:
    """Hashes of substrings that start in more than one place.

    They are written, so that a join with them reads two plain shuffles: only
    then can Spark split the rows of a substring that very many texts share.
    """
    place = F.xxhash64(*TEXT_KEY, f"{kind}_start")
    keys = [f"{kind}1", f"{kind}2"]
    counted = ranges.where(F.col(f"{kind}_start") >= 0).groupBy(*keys).agg(F.min(place).alias("p"), F.max(place).alias("q"), F.max("many").alias("many"))
    return written(ranges.sparkSession, counted.where("p <> q or many").select(*keys), "substrings")


def _settled(ranges: DataFrame, length: int, reach: int) -> tuple[DataFrame, DataFrame]:
    """Spans of ranges whose strings are all repeated, and the ranges to split.

    Those are the open ones and, for each settled stretch that shares bytes
    with an open range, one witness.  It is marked as standing in many places.
    """
    spark, row = ranges.sparkSession, [*TEXT_KEY, "anchor", "low", "high"]
    alive = written(spark, ranges.join(_repeated(ranges, "c"), ["c1", "c2"], "left_semi"), "substrings")
    whole = _repeated(alive, "w").withColumn("all", F.lit(True))
    alive = alive.join(whole, ["w1", "w2"], "left").withColumn("all", F.coalesce("all", F.lit(False)))
    found = written(spark, alive.select(*row, "many", "all", "c1", "c2", "w1", "w2"), "substrings")
    start = F.col("anchor") - reach
    spans = found.where("all and not many").select(*TEXT_KEY, (start + F.col("low")).alias("start"), (start + F.col("high") + length).alias("end"))
    opened = found.where("not all and low < high")
    shared = written(spark, opened.select("c1", "c2").distinct(), "substrings")
    witnesses = (
        found.where("all and low < high").join(shared, ["c1", "c2"], "left_semi")
        .groupBy("w1", "w2").agg(F.min(F.struct(*row)).alias("r")).select("r.*", F.lit(True).alias("many"))
    )
    return spans, written(spark, opened.select(*row, "many").distinct().unionByName(witnesses), "substrings")


def _with_work(texts: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Texts that may be among the keys (semi), or surely are not (anti), without a shuffle of texts."""
    bucket = F.pmod("t1", F.lit(BUCKETS))
    wanted = keys.select(bucket.alias("bucket")).distinct()
    return texts.withColumn("bucket", bucket).join(F.broadcast(wanted), "bucket", how).drop("bucket")


def repeated_spans(texts: DataFrame, length: int, core: int = CORE) -> DataFrame:
    """(t1, t2, start, end) of repeated stretches, overlapping or not, for texts (t1, t2, text)."""
    spark, reach = texts.sparkSession, length - core
    long_texts = texts.where(F.octet_length("text") >= length)
    copies = long_texts.select(*TEXT_KEY, F.octet_length("text").cast("long").alias("end")).groupBy(*TEXT_KEY, "end").count().where("count > 1")
    spans = copies.select(*TEXT_KEY, F.lit(0).cast("long").alias("start"), "end")
    ranges = written(spark, _anchor_ranges(long_texts, length, core), "substrings")
    found, opened = _settled(ranges, length, reach)
    spans = spans.unionByName(found)

    listed = opened.groupBy(*TEXT_KEY).agg(F.collect_set("anchor").alias("anchors"))
    # Texts become bytes once, before the join, and each anchor then copies only what lies around it.
    data = _with_work(long_texts, opened, "left_semi").select(*TEXT_KEY, F.col("text").cast("binary").alias("data"))
    one_each = data.join(listed, TEXT_KEY).dropDuplicates(TEXT_KEY).select(*TEXT_KEY, "data", F.explode("anchors").alias("anchor"))
    start = F.greatest(F.col("anchor") - reach, F.lit(0))
    near = F.substring("data", (start + 1).cast("int"), (F.col("anchor") + length - start).cast("int"))
    contexts = written(spark, one_each.select(*TEXT_KEY, "anchor", start.alias("start"), near.alias("near")), "substrings")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.iloc[first : first + 1000]
                sizes = batch["near"].map(len).to_numpy(np.int64)
                begins = np.cumsum(sizes) - sizes
                low, high = batch["low"].to_numpy(np.int64), batch["high"].to_numpy(np.int64)
                step = -(-(high - low + 1) // PARTS)
                row = np.repeat(np.arange(len(batch)), PARTS)
                below = low[row] + np.tile(np.arange(PARTS), len(batch)) * step[row]
                above = np.minimum(below + step[row] - 1, high[row])
                anchor, start = batch["anchor"].to_numpy(np.int64), batch["start"].to_numpy(np.int64)
                zero = (begins + anchor - reach - start)[row]
                # A part none of whose strings lies in the text is gone.
                kept = (below <= above) & (zero + above >= begins[row]) & (zero + below + length <= (begins + sizes)[row])
                row, below, above, zero = row[kept], below[kept], above[kept], zero[kept]
                hashes = PrefixHashes(b"".join(batch["near"]))
                found = _range_hashes(hashes, zero, (start - begins)[row], below, above, (begins + sizes)[row], length, begins[row])
                yield pd.DataFrame({"t1": batch["t1"].to_numpy()[row], "t2": batch["t2"].to_numpy()[row], "anchor": anchor[row], "low": below, "high": above, "many": batch["many"].to_numpy()[row]} | found)

    size = reach + 1
    while size > 1:
        size = -(-size // PARTS)
        ranges = written(spark, opened.join(contexts, [*TEXT_KEY, "anchor"]).mapInPandas(split, POSITIONS + HASHES), "substrings")
        found, opened = _settled(ranges, length, reach)
        spans = spans.unionByName(found)
    return spans


def without_repeats(docs: DataFrame, length: int = 400, core: int = CORE) -> DataFrame:
    """Every row's (doc_id, n_bytes, removed, kept) after removing repeated strings.

    ``removed`` lists the maximal removed runs as (start, end) byte offsets and
    ``kept`` holds the other bytes, which may begin or end inside a character.
    Strings are judged on the input.  A null text counts as empty; copies of a
    row, too, are repeats of each other.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumns({"t1": F.xxhash64("text"), "t2": F.xxhash64(F.lit(length), "text")})
    spans = repeated_spans(texts.select(*TEXT_KEY, "text"), length, core)
    spans = written(spark, spans.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans")), "substrings")

    run = "array<struct<start: bigint, end: bigint>>"

    @F.pandas_udf(f"removed {run}, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            for part in in_pieces(pd.DataFrame({"text": texts, "spans": spans}), texts, CHARACTERS_AT_ONCE):
                rows = []
                for text, found in zip(part["text"], part["spans"], strict=True):
                    data, runs = text.encode(), []
                    for start, end in sorted((s["start"], s["end"]) for s in found if s is not None) if found is not None else ():
                        if runs and start <= runs[-1]["end"]:
                            runs[-1]["end"] = max(end, runs[-1]["end"])
                        else:
                            runs.append({"start": start, "end": end})
                    edges = [0, *(x for r in runs for x in r.values()), len(data)]
                    rows.append((runs, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                yield pd.DataFrame(rows, columns=["removed", "kept"])

    size = F.octet_length("text").cast("long").alias("n_bytes")
    touched = _with_work(texts, spans, "left_semi").join(spans, TEXT_KEY, "left")
    touched = touched.select("doc_id", size, cut.asNondeterministic()("text", "spans").alias("c")).select("doc_id", "n_bytes", "c.*")
    others = _with_work(texts, spans, "left_anti")
    return touched.unionByName(others.select("doc_id", size, F.array().cast(run).alias("removed"), F.encode("text", "utf-8").alias("kept")))

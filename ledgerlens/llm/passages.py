"""Removal of word passages that an earlier document already holds.

A window of ``length`` consecutive words goes if its words also start in a
document with a smaller id.  Compressed full-text indexes find these windows,
one per shard, and documents are matched against them from the right to the
left.  No document meets an index that can't hold any of its windows:

1. Every window has an anchor, the run of ``core`` words in it with the least
   hash.  Consecutive windows with one anchor form a segment.  Equal windows
   have equal anchors, so segments go to shards by their anchor, and those
   whose anchor a single document holds go nowhere.
2. A segment that many documents share is indexed once, with the smallest of
   their ids.  Its shard's index gives the rows of each of its windows, and with
   them the smallest id of a document that holds it.
3. Where an anchor has very many different segments around it, as at the edges
   of a passage that a third of a corpus quotes, their windows are dealt out by
   their own words and combined before the shuffle, so no shard grows with it.

Words and segments stand by 64-bit hashes until a shard reads its segments as
text; there, windows are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fmindex import FMIndex
from ledgerlens.llm.storage import in_pieces, written

CORE = 4
#: Segments that one index holds, and different ones around an anchor from which windows are dealt out.
SHARD_SEGMENTS = 20_000
#: Characters hashed at once; a longer text is taken whole.
AT_ONCE = 1 << 20

SEGMENTS = "anchor long, segment long, doc long, place long"
#: Bits of a place: its text's checksum, the segment's first word, its number of windows.
VERSION_BITS, WORD_BITS, COUNT_BITS = 29, 28, 6
DOC = ["doc", "version"]


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers and inverse powers of an odd base."""
    base = 0x5851F42D4C957F2D
    powers = lambda b: np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64)))
    signs = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return signs, powers(base), powers(pow(base, -1, 1 << 64))


class _Hashes:
    """Hashes of all stretches of a sequence of numbers, from the sums of its beginnings."""

    def __init__(self, values: np.ndarray) -> None:
        _, power, self._inverse = _tables(1 << max(20, len(values).bit_length()))
        self._sums = np.append(np.uint64(0), np.cumsum(values * power[: len(values)]))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._inverse[start]
        value = (value ^ value >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return value ^ value >> np.uint64(29)


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def segments(texts: list[str], length: int, core: int) -> dict[str, np.ndarray]:
    """Segments of some texts: anchor, hash, number of the text, first word and number of windows."""
    encoded = [text.encode() for text in texts]
    raw = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    blank = (raw == 32) | (raw - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(np.append(True, blank)))
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in encoded)]))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.flatnonzero(owner[: max(0, len(owner) - length + 1)] == owner[length - 1 :])
    if not len(inside):
        return {name: np.zeros(0, np.int64) for name in ("anchor", "segment", "text", "word", "windows")}
    words = _Hashes(_Hashes(_tables(1 << 20)[0][raw])(starts, ends))
    place = np.uint64((1 << max(22, len(starts).bit_length())) - 1)
    at = np.arange(len(starts) - core + 1)
    cores = words(at, at + core)
    least = _least_of(cores & ~place | at.astype(np.uint64), length - core + 1)[inside] & place
    text = owner[inside]
    begin = np.flatnonzero(np.append(True, (np.diff(least) != 0) | (np.diff(text) != 0)))
    low, high = inside[begin], inside[np.append(begin[1:], len(inside)) - 1]
    return {
        "anchor": cores[least[begin].astype(np.int64)].view(np.int64),
        "segment": words(low, high + length).view(np.int64),
        "text": text[begin], "word": low - first[text[begin]], "windows": high - low + 1,
    }


def _all_segments(texts: DataFrame, length: int, core: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for batch in in_pieces(whole, whole["text"], AT_ONCE):
                found = segments(batch["text"].tolist(), length, core)
                doc, version = batch["doc"].to_numpy(), batch["version"].to_numpy()
                place = (version[found["text"]] << WORD_BITS | found["word"]) << COUNT_BITS | found["windows"]
                yield pd.DataFrame({"anchor": found["anchor"], "segment": found["segment"], "doc": doc[found["text"]], "place": place})

    return texts.mapInPandas(find, SEGMENTS)


def _version(place: str) -> F.Column:
    return F.shiftright(place, WORD_BITS + COUNT_BITS)


def _word(place: F.Column) -> F.Column:
    return F.shiftright(place, COUNT_BITS).bitwiseAND(F.lit((1 << WORD_BITS) - 1))


def _pieces(texts: DataFrame, distinct: DataFrame, length: int) -> DataFrame:
    """The words of each distinct segment, from the first document that holds it."""
    listed = distinct.groupBy("doc", _version("place").alias("version")).agg(F.collect_list(F.struct("segment", "anchor", "crowded", "place")).alias("found"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                words = text.encode().split()
                at = places >> COUNT_BITS & (1 << WORD_BITS) - 1
                ends = at + (places & (1 << COUNT_BITS) - 1) + length - 1
                pieces += [b" ".join(words[a:b]).decode() for a, b in zip(at.tolist(), ends.tolist())]
            stacked = {name: np.concatenate(batch[name].to_numpy()) for name in ("segment", "anchor", "crowded")}
            yield pd.DataFrame(stacked | {"doc": np.repeat(batch["doc"].to_numpy(), batch["places"].map(len)), "piece": pieces})

    columns = [F.col(f"found.{name}").alias(name) for name in ("segment", "anchor", "crowded")]
    joined = texts.join(listed, DOC).select("doc", "text", *columns, F.col("found.place").alias("places"))
    return joined.mapInPandas(cut, "segment long, anchor long, crowded boolean, doc long, piece string")


def _indexed_owners(pieces: DataFrame, shards: int, length: int) -> DataFrame:
    """(segment, owners): for each window of a segment, the smallest id of a document that holds it."""

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates("segment")
        split = shard["piece"].str.split(" ")
        lengths = split.map(len).to_numpy(np.int64)
        symbols, _ = pd.factorize(np.array([word for words in split for word in words], object))
        index = FMIndex(symbols, lengths)
        windows = lengths - length + 1
        before = np.cumsum(windows) - windows
        at = np.repeat(np.cumsum(lengths) - lengths - before, windows) + np.arange(windows.sum())
        low, high = index.intervals(symbols[at[:, None] + np.arange(length)], least=2)
        docs = shard["doc"].to_numpy(np.int64)
        owners = np.repeat(docs, windows)
        shared = high > low
        if shared.any():
            rows, which = np.unique(np.stack([low[shared], high[shared]]), axis=1, return_inverse=True)
            held = np.append(docs[index.sequence], np.iinfo(np.int64).max)
            owners[shared] = np.minimum.reduceat(held, rows.T.reshape(-1))[::2][which.reshape(-1)]
        return pd.DataFrame({"segment": shard["segment"].to_numpy(), "owners": np.split(owners, before[1:])})

    dealt = pieces.select("segment", "doc", "piece", F.pmod("anchor", F.lit(shards)).alias("shard"))
    return dealt.groupBy("shard").applyInPandas(search, "segment long, owners array<long>")


def _crowded_owners(pieces: DataFrame, length: int) -> DataFrame:
    """The same for segments whose anchor has too many others around it, by the words of their windows."""
    words = F.split("piece", " ")
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: F.array_join(F.slice(words, i, length), " "))
    each = written(
        pieces.sparkSession,
        pieces.select("segment", "doc", F.posexplode(windows).alias("at", "w")).select("segment", "doc", "at", F.xxhash64("w").alias("w1"), F.xxhash64(F.lit(1), "w").alias("w2")),
        "passages",
    )
    least = written(pieces.sparkSession, each.groupBy("w1", "w2").agg(F.min("doc").alias("owner")), "passages")
    owned = each.join(least, ["w1", "w2"]).groupBy("segment").agg(F.array_sort(F.collect_set(F.struct("at", "owner"))).alias("o"))
    return owned.select("segment", F.col("o.owner").alias("owners"))


def repeated_windows(texts: DataFrame, length: int, core: int = CORE, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """(doc, version, windows) for texts (doc, version, text) with windows that a smaller ``doc`` holds.

    Each number in ``windows`` has a word's position above ``length - core + 1``
    bits that say which windows from there on are meant, the first one highest.
    """
    spark, width = texts.sparkSession, length - core + 1
    found = _all_segments(texts.where(F.octet_length("text") >= 2 * length - 1), length, core)
    shared = written(spark, found.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("anchor"), "passages")
    linked = written(spark, found.join(shared, "anchor", "left_semi"), "passages")
    distinct = written(spark, linked.groupBy("anchor", "segment").agg(F.min(F.struct("doc", "place")).alias("first")).select("anchor", "segment", "first.*"), "passages")
    # Written, so that the join reads plain shuffles, which Spark can split where an anchor has many segments.
    crowded = written(spark, distinct.groupBy("anchor").count().where(F.col("count") > shard_segments // 2).select("anchor", F.lit(True).alias("crowded")), "passages")
    marked = distinct.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    pieces = written(spark, _pieces(texts, marked, length), "passages")
    shards = distinct.count() // shard_segments + 1
    owners = _indexed_owners(pieces.where("not crowded"), shards, length).unionByName(_crowded_owners(pieces.where("crowded"), length))
    owners = written(spark, owners, "passages")

    bits = F.transform("owners", lambda owner, i: F.when(owner < F.col("doc"), F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(width - 1) - i)).otherwise(0))
    taken = linked.join(owners, "segment").select("doc", "place", F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a + b).alias("bits")).where("bits > 0")
    return taken.groupBy("doc", _version("place").alias("version")).agg(
        F.collect_set(F.shiftleft(_word(F.col("place")), width) + F.col("bits")).alias("windows")
    )


def without_known_passages(docs: DataFrame, length: int = 13, core: int = CORE, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Every row's (doc_id, n_words, starts, ends, kept) after removing passages that earlier documents hold.

    Words are what ASCII white space separates.  ``starts`` and ``ends`` bound
    the removed runs of words, and ``kept`` holds the others, joined by single
    spaces.  Windows are judged on the input.  A null text has no words, a null
    id counts as smaller than all others, and rows with equal ids take nothing
    from each other.
    """
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("version", F.crc32(F.col("text").cast("binary")).bitwiseAND(F.lit((1 << VERSION_BITS) - 1)))
    width = length - core + 1
    known = repeated_windows(texts.select(*DOC, "text"), length, core, shard_segments)

    @F.pandas_udf("n_words long, starts array<long>, ends array<long>, kept string")
    def cut(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, windows, strict=True):
            words = text.encode().split()
            if found is None:
                rows.append((len(words), [], [], b" ".join(words).decode()))
                continue
            at, offset = np.nonzero(found[:, None] >> np.arange(width - 1, -1, -1) & 1)
            change = np.zeros(len(words) + 1, np.int64)
            begins = np.unique((found >> width)[at] + offset)
            change[begins] += 1
            change[begins + length] -= 1
            removed = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
            rows.append((len(words), edges[::2], edges[1::2], b" ".join(compress(words, (~removed).tolist())).decode()))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "kept"])

    joined = texts.join(known, DOC, "left")
    return joined.select("doc_id", cut.asNondeterministic()("text", "windows").alias("c")).select("doc_id", "c.*")

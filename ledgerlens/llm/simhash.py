"""Near-duplicate groups from 64-bit fingerprints that differ in a few bits.

A fingerprint takes the majority of each bit over the hashes of a text's word
shingles.  Equal fingerprints are one node.  Two fingerprints at most ``r``
bits apart agree in at least one of ``r + 1`` blocks of bits, so every
fingerprint is dealt to one shard for each block, by that block's value, and
each linked pair meets in a shard.  A shard that is still large is dealt again
by blocks of its other bits; this ends, as fewer and fewer bits are free.

Within a shard a BK-tree, whose children stand under their Hamming distance to
the parent, finds all neighbours: a search follows only the edges that lie
within ``r`` of its own distance.  Trees are built where their shard lies and
not broadcast, because together they grow with the corpus.  A shard returns one
link for each member of a group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.storage import written

BITS = 64
#: Fingerprints in one tree; larger shards are dealt again.
MAX_SHARD = 4096


def fingerprint_of(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of a whole text, unsigned; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split() if text else []  # on bytes, both touch ASCII signs only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Fingerprint column, as a signed long."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return run.asNondeterministic()(text)  # computed once, even where a plan uses it twice


class BKTree:
    """Values under their Hamming distance to the parent."""

    def __init__(self, root: int) -> None:
        self._root = (root, {})

    def near(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self._root]
        while open_nodes:
            here, children = open_nodes.pop()
            distance = (here ^ value).bit_count()
            if distance <= radius:
                found.append(here)
            for d in range(max(1, distance - radius), distance + radius + 1):
                if d in children:
                    open_nodes.append(children[d])
        return found

    def add(self, value: int) -> None:
        here, children = self._root
        while distance := (here ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            here, children = children[distance]


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all (unsigned) values within the radius, directly or over others, one for each member but the first."""
    leader = {values[0]: values[0]}

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    tree = BKTree(values[0])
    for value in values[1:]:
        leader.setdefault(value, value)
        for other in tree.near(value, radius):
            leader[lead(other)] = lead(value)
        tree.add(value)
    return [(v, lead(v)) for v in leader if lead(v) != v]


@cache
def _free_bits(path: str) -> tuple[tuple[int, ...], int]:
    """The bits not used on the way to a shard, and the mask of its own block."""
    if not path:
        return tuple(range(BITS)), 0
    *above, (blocks, block) = [tuple(map(int, p.split("/"))) for p in path.split(".")]
    free, _ = _free_bits(".".join(f"{a}/{b}" for a, b in above))
    own = free[len(free) * block // blocks : len(free) * (block + 1) // blocks]
    return tuple(b for b in free if b not in own), sum(1 << b for b in own)


def _dealt(rows: DataFrame, paths: list[str], blocks: int) -> tuple[DataFrame, list[str]]:
    """Every row of a shard dealt to ``blocks`` narrower ones."""
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    below = {p: [f"{p}.{blocks}/{i}".lstrip(".") for i in range(blocks)] for p in paths}
    out = None
    for i in range(blocks):
        masks = F.create_map(*(F.lit(x) for p in paths for x in (p, signed(_free_bits(below[p][i])[1]))))
        path = F.concat(F.when(F.col("path") == "", "").otherwise(F.concat("path", F.lit("."))), F.lit(f"{blocks}/{i}"))
        part = rows.select(path.alias("path"), F.xxhash64("shard", F.lit(i), F.col("value").bitwiseAND(masks[F.col("path")])).alias("shard"), "value")
        out = part if out is None else out.unionByName(part)
    return out, [x for p in paths for x in below[p]]


def near_links(spark: SparkSession, values: DataFrame, radius: int, max_shard: int = MAX_SHARD) -> DataFrame:
    """Links (a, b) that connect all distinct ``value`` longs at most ``radius`` bits apart."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[int] = []
        shard = None

        def linked(values: list[int]) -> pd.DataFrame:
            found = shard_links(values, radius) if len(values) > 1 else []
            return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

        for batch in batches:
            out = []
            starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=batch["shard"].iloc[0] if len(batch) else 0))
            for at, part in zip([0, *starts], np.split(batch["value"].to_numpy().view(np.uint64), starts)):
                if len(part) and (key := batch["shard"].iloc[at]) != shard:
                    out.append(linked(held))
                    shard, held = key, []
                held += part.tolist()
            yield pd.concat(out) if out else linked([])
        yield linked(held)

    rows, paths = _dealt(values.select(F.lit("").alias("path"), F.lit(0).cast("long").alias("shard"), "value"), [""], radius + 1)
    out = None
    while True:
        large = rows.groupBy("shard").count().where(F.col("count") > max_shard).select("shard")
        large = written(spark, large, "large_shards")
        any_large = not large.isEmpty()
        small = rows.join(large, "shard", "left_anti") if any_large else rows
        part = small.repartition("shard").sortWithinPartitions("shard").select("shard", "value").mapInPandas(links, "a long, b long")
        out = part if out is None else out.unionByName(part)
        if not any_large:
            return out
        rows, paths = _dealt(rows.join(large, "shard", "left_semi"), paths, radius + 1)
        rows = written(spark, rows, "large_shards")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Every row's (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links of at most
    ``max_distance`` bits reach.  Null and empty texts have fingerprint 0 and
    link like any other.  Repeated rows stay; a null doc_id never names a
    component unless all its ids are null.
    """
    spark = docs.sparkSession
    marked = written(spark, docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    nodes = marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first_id"))
    nodes = written(spark, nodes, "fingerprints")
    roots = components(spark, near_links(spark, nodes.select("value"), max_distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "value"), "value", "left").withColumn("root", F.coalesce("root", "value"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("value").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

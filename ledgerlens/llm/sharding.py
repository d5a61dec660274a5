"""Shards of nearly equal bytes, cut along the order of the texts' hashes.

A size-weighted sample of keys gives the quantiles that part the key space into
many ranges of about the same bytes.  Their true sizes are then counted, and a
range that came out overfull, as one does that holds a large group of equal
texts, is subdivided.  Ranges then go, the largest first, to the shard with the
fewest bytes.  Equal texts have equal keys and so share a range.  A group of them
stays in one shard unless it is larger than an even share.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written

#: Ranges for each shard and sampled keys for each range; both bound what the driver holds.
RANGES_PER_SHARD = 512
KEYS_PER_RANGE = 32


def splitters(keys: np.ndarray, weights: np.ndarray, ranges: int) -> np.ndarray:
    """First keys of up to ``ranges`` ranges of equal weight; a key that fills a range is one of its own."""
    order = np.argsort(keys, kind="stable")
    keys, total = keys[order], np.cumsum(weights[order])
    if not len(keys):
        return keys
    cuts = keys[np.searchsorted(total, total[-1] * np.arange(1, ranges) / ranges)]
    values, times = np.unique(cuts, return_counts=True)
    alone = values[(times > 1) & (values < np.iinfo(np.int64).max)]
    return np.union1d(values, alone + 1)


def fullest_last(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each size: from the largest down, the one that has the least so far."""
    chosen, filled = np.zeros(len(sizes), np.int64), [(0, shard) for shard in range(shards)]
    for i in np.argsort(-sizes, kind="stable"):
        held, chosen[i] = filled[0]
        heapq.heapreplace(filled, (held + int(sizes[i]), int(chosen[i])))
    return chosen


def byte_balanced_shards(docs: DataFrame, shards: int = 8, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """Every row's (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps.  Shards differ by
    about one range, unless single documents or groups of equal texts are so
    large that they cannot be evened out.  Repeated rows and null ids are kept.
    """
    spark, ranges = docs.sparkSession, shards * ranges_per_shard
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).withColumn("within", F.xxhash64("doc_id", "key"))
    rows = written(spark, rows, "sharding")
    total = rows.agg(F.sum("size")).first()[0] or 1

    step = total / (ranges * KEYS_PER_RANGE)  # a row of this size or more is always drawn
    draw = F.pmod(F.xxhash64("within", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.where(draw * step < F.col("size")).select("key", "size").toPandas()
    starts = splitters(sample["key"].to_numpy(np.int64), np.maximum(sample["size"].to_numpy(float), step), ranges)
    edges = spark.sparkContext.broadcast(starts)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges.value, keys.to_numpy(np.int64), side="right"))

    ranged = rows.withColumn("range", range_of("key"))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
    # Ranges of several keys are cut by key, so equal texts stay together; one of a single key is cut by row.
    parts = sizes.select("range", "low", "high", (F.col("low") == F.col("high")).alias("equal"), F.ceil(F.col("bytes") * ranges / (2 * total)).cast("int").alias("parts"))
    span = F.col("high").cast("double") - F.col("low").cast("double")
    by_key = F.floor((F.col("key").cast("double") - F.col("low").cast("double")) / (span + 1) * F.col("parts"))
    part = F.when(F.col("low") == F.col("high"), F.pmod("within", "parts")).otherwise(F.least(by_key, F.col("parts") - 1))
    placed = written(spark, ranged.join(F.broadcast(parts), "range").withColumn("part", part.cast("int")).drop("low", "high", "parts"), "sharding")

    # At most about twice as many rows as ranges.
    table = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.first("equal").alias("equal")).toPandas()
    table = table.sort_values(["range", "part"], ignore_index=True)
    whole = table["equal"].astype(bool) & (table.groupby("range")["bytes"].transform("sum") <= total / shards)
    unit = table.groupby(["range", table["part"].where(~whole, 0)]).ngroup().to_numpy()
    table["shard"] = fullest_last(np.bincount(unit, table["bytes"]), shards)[unit]
    table["first_slot"] = table.groupby("shard")["rows"].cumsum() - table["rows"]
    placement = spark.createDataFrame(
        table[["range", "part", "shard", "first_slot"]].astype("int64").values.tolist(),
        "range int, part int, shard int, first_slot long",
    )
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    return (
        placed.withColumn("nth", F.row_number().over(order))
        .join(F.broadcast(placement), ["range", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth") - 1).alias("slot"))
    )

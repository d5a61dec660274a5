"""Upserts: apply a batch of keyed rows to a table, newest version winning.

A merge keeps the current rows whose key has no update (an anti-join on the
key) and adds the updates.  When the update keys are provably few, they are
broadcast and the current rows stream through a map-side anti-join with no
shuffle, so a merge costs one scan and one write of them; otherwise both sides
shuffle on the key.  The current rows are a whole table or those parts of it
that can hold the keys.  Applying the same batch again produces the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.attribution import MAX_BROADCAST_ROWS, bounded_broadcast


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (put the newest first)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def upsert(
    current: DataFrame, updates: DataFrame, key: Sequence[str], max_broadcast_keys: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same key.

    Both inputs must hold at most one row per key and the same columns.  A NULL
    in a key matches a NULL, so applying the same updates again changes nothing.  The
    update keys are broadcast when a bounded count shows at most
    ``max_broadcast_keys`` of them, so the current table is never shuffled.
    """
    keys = bounded_broadcast(updates.select(*(F.col(k).alias(f"_key_{k}") for k in key)), max_broadcast_keys)
    same = [current[k].eqNullSafe(keys[f"_key_{k}"]) for k in key]
    kept = current.join(keys, same, "left_anti")
    return kept.unionByName(updates)

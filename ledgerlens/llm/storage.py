"""Written tables and models fitted on bounded samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import written

__all__ = ["fitted", "in_pieces", "written"]


def in_pieces(batch: pd.DataFrame, texts: pd.Series, characters: int) -> Iterator[pd.DataFrame]:
    """The rows of a batch in pieces of about so many characters; a longer text stands alone or ends a piece."""
    number = np.cumsum(texts.str.len().to_numpy(np.int64)) // characters
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(batch)]
    return (batch.iloc[a:b] for a, b in zip(edges, edges[1:]) if a < b)


def fitted(texts: DataFrame, labels: DataFrame, max_rows: int, fit: Callable[[pd.DataFrame], Any]) -> Any:
    """What ``fit`` makes of labelled texts (text, label), those whose hash is lowest, ``max_rows`` at most; None without any.

    ``labels`` holds (text_hash, label), the hash being ``xxhash64(text)``.  Of
    several labels for equal texts the commonest counts, then the smallest, so
    neither the order nor the partitioning of the rows changes the model.  Only
    hashes are shuffled until the rows are chosen.  The model is fitted in one
    task: texts never reach the driver, a lost executor costs one fit, and
    numerical libraries keep to the cores of that task.
    """
    labels = written(labels.sparkSession, labels.where("text_hash is not null and label is not null").select("text_hash", "label"), "labels")
    last = labels.select("text_hash").distinct().orderBy("text_hash").limit(max_rows).agg(F.max("text_hash")).first()[0]
    if last is None:
        return None
    votes = labels.where(F.col("text_hash") <= last).groupBy("text_hash", "label").count()
    chosen = votes.groupBy("text_hash").agg(F.min(F.struct(-F.col("count"), "label")).alias("best")).select("text_hash", "best.label")
    hashed = texts.select("text", F.xxhash64("text").alias("text_hash")).where(F.col("text_hash") <= last)
    sample = hashed.join(F.broadcast(chosen), "text_hash").dropDuplicates(["text_hash"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True).drop(columns="text_hash")
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows))]})

    return pickle.loads(sample.coalesce(1).sortWithinPartitions("text_hash").mapInPandas(run, "model binary").first()[0])

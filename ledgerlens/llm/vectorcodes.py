"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined by Lloyd's rounds in whole numbers, so neither the order
nor the partitioning of the rows changes them.  Every task builds cover trees
over its own vectors, one for each part and block, and writes them once.  Each
round reads the trees, and only the sums for each entry leave a task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.covertree import CoverTree
from ledgerlens.llm.storage import written

#: Steps in one unit of a component.
SCALE = 256
#: Components beyond it count as this many steps; double precision then holds squared distances exactly.
BOUND = 1 << 22
#: Vectors under one set of trees.
BLOCK = 8192

BLOCKS = "vec_id array<bigint>, label array<string>, trees binary"
CODES = "vec_id long, label string, code binary, error long"


def _whole_numbers(vectors: pd.Series) -> np.ndarray:
    return np.clip(np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE), -BOUND, BOUND).astype(np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there, not empty, and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def first_entries(vectors: DataFrame, entries: int) -> np.ndarray:
    """The vectors with the smallest ids, as whole numbers; of equal ids, the least vector."""
    last = vectors.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries).agg(F.max("vec_id")).first()[0]
    if last is None:
        return np.zeros((0, 0), np.int64)
    first = vectors.where(F.col("vec_id") <= last).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return _whole_numbers(first.toPandas().sort_values("vec_id")["embedding"])


def _blocks(vectors: DataFrame, parts: int, block: int) -> DataFrame:
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            rows = pd.concat(held, ignore_index=True)
            trees = [CoverTree(part) for part in np.split(_whole_numbers(rows["embedding"]), parts, axis=1)]
            ids = [None if x is None or x != x else int(x) for x in rows["vec_id"].tolist()]
            return pd.DataFrame({"vec_id": [ids], "label": [rows["label"].tolist()], "trees": [pickle.dumps(trees)]})

        for batch in batches:
            for begin in range(0, len(batch), block):
                held.append(batch.iloc[begin : begin + block])
                if sum(map(len, held)) >= block:
                    yield packed()
                    held.clear()
        if held:
            yield packed()

    return vectors.select("vec_id", F.col("label").cast("string"), "embedding").mapInPandas(build, BLOCKS)


def _refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(pickle.loads(trees)):
                    more, number = tree.totals(codebooks[part])
                    sums[part] += more
                    counts[part] += number
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry]} | {f"x{i}": sums[part, entry, i] for i in range(width)})

    columns = [f"x{i}" for i in range(width)]
    found = blocks.select("trees").mapInPandas(add_up, ", ".join(f"{name} long" for name in ["part", "entry", "n", *columns]))
    totals = found.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in ["n", *columns])).toPandas()
    refined = codebooks.copy()
    refined[totals["part"], totals["entry"]] = totals[columns].to_numpy(np.int64) // totals[["n"]].to_numpy(np.int64)
    return refined


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, block: int = BLOCK) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` (vec_id, embedding, label), and the codebooks (part, entry, component).

    A code (vec_id, label, code, error) has one byte for each part; ``error`` is
    its squared distance from the vector, in steps of 1 / 256.  Ties go to the
    first entry.  Null, empty and non-finite vectors get no code.  Repeated rows
    are coded and counted each; a null id is kept, but starts no entry.  Fewer
    ids than ``entries`` make smaller codebooks.  All vectors must have one
    length, which ``parts`` divides.
    """
    spark, vectors = vectors.sparkSession, usable(vectors)
    first = first_entries(vectors, entries)
    if not len(first):
        return spark.createDataFrame([], CODES), np.zeros((parts, 0, 0), np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"{parts} equal parts need vectors of a length that they divide, not {first.shape[1]}")
    codebooks = np.stack(np.split(first, parts, axis=1))
    blocks = written(spark, _blocks(vectors, parts, block), "vector_codes")
    for _ in range(rounds):
        codebooks = _refined(blocks, codebooks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, squares = zip(*(tree.assigned(codebooks[part]) for part, tree in enumerate(pickle.loads(row.trees))))
                whole = np.stack(codes, axis=1).astype(np.uint8)
                ids = pd.array([None if x is None or x != x else int(x) for x in row.vec_id], "Int64")
                yield pd.DataFrame({"vec_id": ids, "label": row.label, "code": list(map(bytes, whole)), "error": np.sum(squares, axis=0)})

    return written(spark, blocks.mapInPandas(encode, CODES), "vector_codes"), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all vectors with the same label; null is a label."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")

"""Token-id files: ids packed into the fewest bits that hold the vocabulary.

Documents are range-partitioned and sorted by id, tokenised once, and written
as blocks of consecutive documents.  A block is one row of a Parquet table:
its shard (the range partition) and number, the document ids and token counts
it covers, and the packed ids.  All ids take the same number of bits, so token
``i`` of a block starts at bit ``i * width``: readers unpack a block with numpy
in one step, or jump straight to any token.  Parquet row groups carry the shard
and block numbers, so a reader of one range opens only its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vocabulary import LibraryWordEncoder
from ledgerlens.session import new_run_dir

BLOCK_TOKENS = 1 << 17

BLOCK_SCHEMA = (
    "shard int, block int, n_block_tokens long, width int, "
    "doc_ids array<bigint>, counts array<bigint>, packed binary"
)
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids_le binary"


def bit_width(vocabulary_size: int) -> int:
    """Bits needed for the largest id of a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive ``width``-bit numbers, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    out = []
    for chunk in np.split(ids, range(1 << 16, len(ids), 1 << 16)):  # a multiple of 8 ids fills whole bytes
        raw = np.ascontiguousarray(chunk, dtype="<u4").view(np.uint8).reshape(-1, 4)
        bits = np.unpackbits(raw, axis=1, bitorder="little")[:, :width]
        out.append(np.packbits(bits.reshape(-1), bitorder="little").tobytes())
    return b"".join(out)


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, reading only the bytes that hold them."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(packed, f"<u{size}", count, start * size).astype("<u4")
    first, shift = divmod(start * width, 8)
    raw = np.frombuffer(packed, np.uint8)[first : (start + count) * width // 8 + 1]
    bits = np.unpackbits(raw, bitorder="little")[shift : shift + count * width].reshape(count, width)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Tokenise ``docs`` (doc_id, text) and write them to ``path`` in id order.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows with equal or null ids are kept, next to each other (nulls first).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = LibraryWordEncoder.cached(shared.value)
        width, end = bit_width(max(encoder.vocabulary_size, end_id + 1)), np.array([end_id], "<u4").tobytes()
        shard, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        counts: list[int] = []
        held: list[bytes] = []

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            columns = "shard", "block", "n_block_tokens", "width", "doc_ids", "counts", "packed"
            return pd.DataFrame([(shard, number, len(ids), width, doc_ids, counts, pack(ids, width))], columns=columns)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"].tolist()), strict=True):
                doc_ids.append(None if doc_id is None or doc_id != doc_id else int(doc_id))
                counts.append(len(ids) // 4 + 1)
                held += (ids, end)
                size += counts[-1]
                if size >= block_tokens:
                    yield block()
                    number, size = number + 1, 0
                    doc_ids, counts, held = [], [], []
        if doc_ids:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its id, the number of tokens before it, its count and its ids.

    ``ids_le`` holds the ids as little-endian unsigned 32-bit integers, ready
    for ``numpy.frombuffer``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file range, so this ordering handles as many rows as there were write tasks.
    shards = (
        blocks.groupBy("shard").agg(F.sum("n_block_tokens").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    )
    offsets = (
        blocks.select("shard", "block", F.coalesce(F.sum("n_block_tokens").over(in_shard), F.lit(0)).alias("in_shard"))
        .join(shards, "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("in_shard")).alias("block_start"))
    )

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts = np.asarray(row.counts, np.int64)
                ids = unpack(row.packed, row.width, 0, int(counts.sum())).tobytes()
                before = np.concatenate([[0], np.cumsum(counts)])
                yield pd.DataFrame({
                    "doc_id": pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"),
                    "start": row.block_start + before[:-1],
                    "n_tokens": counts,
                    "ids_le": [ids[4 * a : 4 * b] for a, b in zip(before[:-1], before[1:], strict=True)],
                })

    return blocks.join(offsets, ["shard", "block"]).mapInPandas(documents, TOKEN_SCHEMA)


def token_files(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and read them back."""
    path = new_run_dir(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_json, end_id)
    return read_token_files(docs.sparkSession, path)

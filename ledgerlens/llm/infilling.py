"""Texts rearranged so that a language model learns to fill in their middle.

A text is cut into prefix, middle and suffix, and the middle moves to the end:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is

Cuts and forms follow from a document's id alone, so any rerun gives the same
texts.  Whole batches are rearranged at once: the cuts give the places where the
distance between a byte and its target changes, their running sum gives every
byte's distance, and one scatter builds all outputs.  The way back finds the
marks, forms the distances again and gathers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.llm.storage import in_pieces

MARKS = ("<P>", "<S>", "<M>")
PREFIX, SUFFIX, MIDDLE = (np.frombuffer(mark.encode(), np.uint8) for mark in MARKS)
SIZE = 3
AT_ONCE = 1 << 21


def _distances(starts: np.ndarray, targets: np.ndarray, sizes: np.ndarray, total: int) -> np.ndarray:
    """For each of ``total`` bytes in stretches that follow each other, its target less its place."""
    filled = sizes.reshape(-1) > 0
    change = np.zeros(total, np.int64)
    change[starts.reshape(-1)[filled]] = np.diff((targets - starts).reshape(-1)[filled], prepend=0)
    return np.cumsum(change)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins and the last ends."""
    encoded = [text.encode() for text in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def _parted(data: np.ndarray, edges: np.ndarray) -> list[str]:
    whole = data.tobytes()
    return [whole[a:b].decode() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def rearrange(texts: list[str], first: np.ndarray, second: np.ndarray, forms: np.ndarray) -> list[str]:
    """Each text in its form, cut after ``first`` and ``second`` code points."""
    data, edges = _joined(texts)
    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    before = np.searchsorted(characters, edges[:-1])
    moved = forms != "plain"
    low = np.where(moved, characters[np.where(moved, before + first, 0)], edges[1:])
    high = np.where(moved, characters[np.where(moved, before + second, 0)], edges[1:])
    starts = np.stack([edges[:-1], low, high], axis=1)
    sizes = np.diff(starts, axis=1, append=edges[1:, None])
    prefix, middle, suffix = sizes.T
    ends = np.append(0, np.cumsum(np.diff(edges) + 3 * SIZE * moved))
    out, begin = np.empty(ends[-1], np.uint8), ends[:-1]
    spm = forms == "spm"
    prefix_at = begin + np.where(moved, SIZE + np.where(spm, suffix + SIZE, 0), 0)
    suffix_at = begin + SIZE + np.where(spm, 0, prefix + SIZE)
    middle_at = begin + 3 * SIZE + prefix + suffix
    targets = np.stack([prefix_at, middle_at, suffix_at], axis=1)
    out[np.arange(len(data)) + _distances(starts, targets, sizes, len(data))] = data
    for mark, at in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        out[at[moved, None] - SIZE + np.arange(SIZE)] = mark
    return _parted(out, ends)


def restore(outputs: list[str], forms: np.ndarray) -> list[str]:
    """The texts that ``rearrange`` was given."""
    data, edges = _joined(outputs)
    begin, end = edges[:-1], edges[1:]
    moved = forms != "plain"
    opened = np.flatnonzero(data == PREFIX[0])
    opened = opened[opened + SIZE <= len(data)]
    opened = opened[(data[opened + 2] == PREFIX[2]) & np.isin(data[opened + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    holder = np.searchsorted(edges, opened, side="right") - 1
    marks = opened[moved[holder] & (opened + SIZE <= end[holder])].reshape(-1, 3)
    spm = (forms == "spm")[moved]
    # Stretches of the output in the order of the text; a plain text is one prefix.
    starts, sizes = np.stack([begin, end, end], axis=1), np.stack([end - begin, 0 * end, 0 * end], axis=1)
    one, two, last = marks.T
    sizes_of = {"first": two - one - SIZE, "next": last - two - SIZE}
    starts[moved] = np.stack([np.where(spm, two, one) + SIZE, last + SIZE, np.where(spm, one, two) + SIZE], axis=1)
    sizes[moved] = np.stack([
        np.where(spm, sizes_of["next"], sizes_of["first"]), end[moved] - last - SIZE, np.where(spm, sizes_of["first"], sizes_of["next"]),
    ], axis=1)
    places = np.append(0, np.cumsum(sizes.reshape(-1)))
    source = np.arange(places[-1]) + _distances(places[:-1].reshape(-1, 3), starts, sizes, places[-1])
    return _parted(data[source], places[::3])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Every row's (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts code points, the units of the cuts.  ``plain_percent`` of all
    texts stay as they are, and of the others ``spm_percent`` take the form
    ``spm``.  Texts that are empty, null or already hold a mark stay plain, and
    their counts are null.  Rows with equal ids are cut at the same share of
    their length; a null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.contains("text", F.lit(MARKS[0])) | F.contains("text", F.lit(MARKS[1])) | F.contains("text", F.lit(MARKS[2]))
    cut = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
        .withColumn("n", F.char_length("text").cast("long"))
        .withColumns({"c1": draw(0) % (F.col("n") + 1), "c2": draw(1) % (F.col("n") + 1)})
        .withColumn("form", F.when((F.col("n") == 0) | marked | (draw(2) % 100 >= 100 - plain_percent), "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm"))
        .withColumns({"low": F.least("c1", "c2"), "high": F.greatest("c1", "c2")})
    )

    @F.pandas_udf("string")
    def output(text: pd.Series, low: pd.Series, high: pd.Series, form: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"text": text, "low": low, "high": high, "form": form})
        return pd.Series([
            made for piece in in_pieces(rows, text, AT_ONCE)
            for made in rearrange(piece["text"].tolist(), piece["low"].to_numpy(), piece["high"].to_numpy(), piece["form"].to_numpy(object))
        ], dtype=object)

    moved = lambda count: F.when(F.col("form") != "plain", count)
    return cut.select(
        "doc_id", "n", "form", moved(F.col("low")).alias("prefix_chars"), moved(F.col("high") - F.col("low")).alias("middle_chars"),
        output.asNondeterministic()("text", "low", "high", "form").alias("output"),
    )


@F.pandas_udf(StringType())
def _restored(output: pd.Series, form: pd.Series) -> pd.Series:
    rows = pd.DataFrame({"output": output, "form": form})
    return pd.Series([
        text for piece in in_pieces(rows, output, AT_ONCE) for text in restore(piece["output"].tolist(), piece["form"].to_numpy(object))
    ], dtype=object)


def restored(output: str, form: str) -> Column:
    """The text behind an output and its form."""
    return _restored(output, form)

"""Exact byte-pair encoding by dynamic programming over prefixes.

Greedy merging gives every prefix of a word exactly one encoding, and that
encoding is the one of a shorter prefix plus one more token.  So it is enough
to store the last token of every prefix: among the tokens that end there (all
found in one pass of a suffix-matching automaton), it is the one that merging
would leave beside the last token of the prefix before it.  Following these
tokens backwards gives the ids of the word.  A sequence is the result of
merging exactly if each two neighbours are, which makes the pair test enough.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split of byte-level tokenizers: contractions, letters, numbers, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces, and pairs of tokens, whose result a worker process keeps; beyond it a new store is begun.
MAX_KEPT = 250_000
#: Texts whose results are sent back together.
TEXTS_AT_ONCE = 256

ENCODED = "ids array<int>, decoded string"

_codecs: dict[int, "BytePairCodec"] = {}


def byte_signs() -> dict[str, int]:
    """The printable sign that vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceStore(dict):
    """Ids of pieces, as little-endian unsigned 32-bit integers, found when first asked for.

    A full store is set aside once, so that pieces in use move on to the new one.
    """

    def __init__(self, find: Callable[[bytes], list[int]]) -> None:
        self._find = find
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_KEPT:
            self._older = dict(self)
            self.clear()
        ids = self._older.pop(piece, None)
        if ids is None:
            found = self._find(piece.encode())
            ids = struct.pack(f"<{len(found)}I", *found)
        self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder of a byte-level vocabulary file (JSON with merges)."""

    def __init__(self, tokenizer_json: str) -> None:
        import ahocorasick

        spec, signs = json.loads(tokenizer_json), byte_signs()
        raw = lambda token: bytes(signs[c] for c in token)
        ids = {raw(token): i for token, i in spec["model"]["vocab"].items() if all(c in signs for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        for content in self.special:
            ids.pop(content.encode(), None)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self._bytes = {i: token for token, i in ids.items()} | {i: c.encode() for c, i in self.special.items()}
        self._ids = ids
        self._made = {ids[a + b]: (rank, ids[a], ids[b]) for (a, b), rank in self._rank.items() if {a, b, a + b} <= ids.keys()}
        self._joined = {a << 32 | b: rank for rank, a, b in self._made.values()}
        made = lambda token: self._made.get(token, (-1,))[0]
        #: Whether each token is made by one merge only, after those of its parts.
        self._in_order = len(self._made) == len(self._rank) and all(made(a) < rank > made(b) for rank, a, b in self._made.values())
        self._endings = ahocorasick.Automaton()
        for token, i in ids.items():
            self._endings.add_word(token.decode("latin-1"), (len(token), i))
        self._endings.make_automaton()
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._beside: dict[int, bool] = {}
        self._kept = PieceStore(lambda piece: self.piece_ids(piece))

    @classmethod
    def cached(cls, tokenizer_json: str) -> "BytePairCodec":
        """This process's codec, with the pieces it has met in earlier tasks."""
        key = hash(tokenizer_json)
        if key not in _codecs:
            _codecs.clear()
            _codecs[key] = cls(tokenizer_json)
        return _codecs[key]

    def merged(self, data: bytes) -> list[bytes]:
        """Plain greedy merging, lowest rank first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self._rank.get(pair, len(self._rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these tokens again.

        The merges that made them are undone, latest first.  At each step, the
        tokens that meet in the middle must have no merge that comes earlier.
        """
        if not self._in_order:
            a, b = self._bytes[left], self._bytes[right]
            return a + b not in self._ids and self.merged(a + b) == [a, b]
        limit = len(self._rank)
        while self._joined.get(left << 32 | right, limit) >= limit:
            a, b = self._made.get(left), self._made.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                limit, left = a[0], a[2]
            else:  # of equal merges, the left one comes first
                limit, right = b[0] + 1, b[1]
        return False

    def piece_ids(self, piece: bytes) -> list[int]:
        """Ids of one piece of a split text."""
        if piece in self._ids:
            return [self._ids[piece]]
        last: list[int] = [-1] * (len(piece) + 1)
        length: list[int] = [0] * (len(piece) + 1)
        for end, (size, token) in self._endings.iter(piece.decode("latin-1")):
            start = end + 1 - size
            if length[end + 1] or start and not length[start]:
                continue
            if start:
                known = self._beside.get(last[start] << 32 | token)
                if known is None:
                    if len(self._beside) >= MAX_KEPT:
                        self._beside.clear()
                    known = self._beside[last[start] << 32 | token] = self.stay_apart(last[start], token)
                if not known:
                    continue
            last[end + 1], length[end + 1] = token, size
        found, at = [], len(piece)
        while at:
            found.append(last[at])
            at -= length[at]
        return found[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; special tokens written in it get their own ids."""
        out = []
        for part in self._special_split.split(text) if self.special else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            else:
                out.append(b"".join(map(self._kept.__getitem__, PIECES.findall(part))))
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode(errors="replace")


def encoded(spark: SparkSession, text: Column | str, tokenizer_json: str) -> Column:
    """A struct of the text's ids and the text decoded from them.

    A null or empty text has no ids and decodes to the empty text.
    """
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf(ENCODED)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec.cached(shared.value)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids = [codec.encode(t or "") for t in texts.iloc[at : at + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"ids": [x.view(np.int32) for x in ids], "decoded": [codec.decode(x) for x in ids]})

    return run.asNondeterministic()(text)

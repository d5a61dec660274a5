"""Word-by-word use of a library tokenizer, for texts that repeat their words."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import chain, filterfalse, pairwise

import numpy as np

#: Words whose ids a worker process keeps; beyond it the store starts anew.
MAX_KEPT_WORDS = 1_000_000
TEXTS_AT_ONCE, WORDS_AT_ONCE = 256, 1024
WORD_END = "</w>"

_encoders: dict[int, "LibraryWordEncoder"] = {}


class LibraryWordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Holds for tokenizers that ignore case, drop white space and split letters
    from punctuation, so that a text's ids are those of its words in order;
    others are refused.  Ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._kept: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        #: Ids that can only end a word, for tokenizers that mark them.
        self._ending = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ending[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        parts = self._library([b"letters", b",", b"and", b"."])
        if self._library([b"Letters,  \n\tAND."]) != [b"".join(parts)]:
            raise ValueError("this tokenizer does not treat words independently")

    @classmethod
    def cached(cls, tokenizer_json: str) -> "LibraryWordEncoder":
        """This process's encoder, with the words it has met in earlier tasks."""
        key = hash(tokenizer_json)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = cls(tokenizer_json)
        return _encoders[key]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            # A text's ASCII white space separates its words; any other is left to the library.
            split = [text.encode().split() if text else [] for text in texts[at : at + TEXTS_AT_ONCE]]
            if len(self._kept) > MAX_KEPT_WORDS:
                self._kept = {}
            found = [self._looked_up(words) for words in split]
            unknown = [words for words, ids in zip(split, found, strict=True) if ids is None]
            self._learn(set(filterfalse(self._kept.__contains__, chain.from_iterable(unknown))))
            yield from (self._looked_up(words) if ids is None else ids for words, ids in zip(split, found, strict=True))

    def _looked_up(self, words: list[bytes]) -> bytes | None:
        """The ids of some words, or None if one of them is new."""
        try:
            return b"".join(map(self._kept.__getitem__, words))
        except KeyError:
            return None

    def _learn(self, words: set[bytes]) -> None:
        """Words of letters are kept by their lower case, with the mark behind them put on again."""
        simple, other = [], []
        for word in words:
            mark = word[-1:] if word.endswith((b".", b",")) else b""
            stem = word[: len(word) - len(mark)].lower()
            if stem.isalpha() or stem.decode().isalpha():
                simple.append((word, stem, mark))
            else:
                other.append(word)
        self._kept.update(zip(other, self._library(other), strict=True))
        stems = [*{part for _, stem, mark in simple for part in (stem, mark) if part and part not in self._kept}]
        for at in range(0, len(stems), WORDS_AT_ONCE):
            part = stems[at : at + WORDS_AT_ONCE]
            self._kept.update(zip(part, self._in_one_text(part), strict=True))
        self._kept.update((word, self._kept[stem] + self._kept[mark] if mark else self._kept[stem]) for word, stem, mark in simple)

    def _in_one_text(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that hold either letters or marks only, told apart by the ids that end a word."""
        ids = np.array(self._tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self._ending[ids]) + 1)
        if len(ends) != len(words) or ends[-1] != 4 * len(ids):
            return self._library(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def _library(self, words: list[bytes]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [struct.pack(f"<{len(x)}I", *x.ids) for x in found]

"""Toxicity scores from a small recurrent network over overlapping windows.

A word enters the network as the sum of a vector of its own, if it was seen
often enough in training, and the mean vector of its hashed character n-grams.
Words that surely mark toxic or clean texts start with a vector that says so,
which lets a few labels teach much.  A bidirectional gated recurrent layer
reads a window of words, attention pools its states, and a logistic unit scores
the window.  A text is as toxic as its worst window.  The network is small
enough to train in numpy.  Labels belong to whole texts, so after a first look
at random windows it is trained in rounds on those windows of each text, toxic
or clean, that it then takes for the worst.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import fitted

#: Labelled rows that the network is fitted on at most, drawn by a hash of their text.
MAX_TRAINING_ROWS = 4000
#: Rounds of training on the windows of each text that look worst to the network.
ROUNDS, WORST_WINDOWS = 5, 2
#: Batches learned in each round, however few texts have labels.
STEPS = 50
WINDOW, STRIDE = 32, 16
GRAMS_HASHED, GRAM_SIZES = 1 << 14, (5,)
#: Training words with a feature for it to be used; rarer ones would only name single texts.
LEAST_SEEN = 8
#: Standard deviations within which a word's share of toxic texts counts as chance.
CHANCE = 2
SIZE, HIDDEN = 16, 8
WINDOWS_AT_ONCE, TEXTS_AT_ONCE = 1024, 2048
MASK = np.uint32(0x9E3779B1)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, its n-grams' features, and where those of each word begin."""
    tail = max(GRAM_SIZES)
    signs = np.frombuffer("".join(f"\x02{w}" + "\x03" * tail for w in words).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(w) + 1 for w in words])
    begins = np.cumsum(lengths + tail) - lengths - tail
    starts = np.cumsum(lengths) - lengths
    at = np.repeat(begins - starts, lengths) + np.arange(lengths.sum())
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), MASK))
    own = np.add.reduceat(signs[at] * powers[place], starts)
    grams = []
    for size in GRAM_SIZES:
        mixed = np.full(len(at), size, np.uint32)
        for i in range(size):
            mixed = (mixed ^ signs[at + i]) * MASK
        grams.append((mixed >> np.uint32(10)) % np.uint32(GRAMS_HASHED))
    features = np.stack(grams, axis=1).reshape(-1).astype(np.int64)
    return own, features, starts * len(GRAM_SIZES)


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word, end excluded, of every window of texts with these word counts, laid end to end."""
    firsts, lasts, begin = [], [], 0
    for n in counts.tolist():
        first = np.arange(0, max(n - STRIDE, 1), STRIDE)
        firsts.append(begin + first)
        lasts.append(begin + np.minimum(first + WINDOW, n))
        begin += n
    return np.concatenate(firsts), np.concatenate(lasts)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows with the sum of the values of each."""
    out, order = np.zeros((size, values.shape[1]), values.dtype), np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    out[rows[starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


class Network:
    """Parameters, forward pass and gradients; states hold the forward half, then the backward one.

    ``vocabulary`` holds the sorted hashes of the words that have vectors of their own.
    """

    def __init__(self, vocabulary: np.ndarray, seed: int = 0) -> None:
        self.vocabulary = vocabulary
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        state = 2 * HIDDEN
        self.p = {
            "words": draw(len(vocabulary), SIZE, scale=0.1),
            "grams": draw(GRAMS_HASHED, SIZE, scale=0.3),
            "input": draw(SIZE, 3 * state, scale=SIZE**-0.5),
            "shift": np.zeros(3 * state, np.float32),
            "carry": draw(state, 3 * state, scale=HIDDEN**-0.5),
            "attend": draw(state, scale=0.1),
            "out": draw(state, scale=0.3),
            "bias": np.full(1, -2, np.float32),
        }
        self.known_grams = np.ones(GRAMS_HASHED, bool)
        forward = np.arange(state) < HIDDEN
        #: Which gate inputs belong to the forward half, and which state feeds which.
        self.forward_gates = np.tile(forward, 3).astype(np.float32)
        self.own_half = (forward[:, None] == np.tile(forward, 3)).astype(np.float32)

    def known(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are in the vocabulary, and where."""
        at = np.searchsorted(self.vocabulary, own)
        found = np.flatnonzero(np.append(self.vocabulary, 0)[at] == own)
        found = found[at[found] < len(self.vocabulary)]
        return found, at[found]

    def vectors(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        own, grams, starts = features
        counts = np.diff(np.append(starts, len(grams)))[:, None].astype(np.float32)
        pieces = self.p["grams"] * self.known_grams[:, None]
        vectors = np.add.reduceat(pieces.take(grams, axis=0), starts, axis=0) / counts
        words, at = self.known(own)
        vectors[words] += self.p["words"][at]
        return vectors

    def gates(self, features) -> tuple[np.ndarray, np.ndarray]:
        """What each word puts into the gates of the forward and of the backward half."""
        both = self.vectors(features) @ self.p["input"] + self.p["shift"]
        return both * self.forward_gates, both * (1 - self.forward_gates)

    def run(self, gates: tuple[np.ndarray, np.ndarray], codes: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows: ``codes`` (step, window) are rows of ``gates``, ``real`` marks words."""
        steps, width = codes.shape
        ahead, back = gates
        carry, state = self.p["carry"] * self.own_half, np.zeros((width, 2 * HIDDEN), np.float32)
        states = np.empty((steps, width, 2 * HIDDEN), np.float32)
        for t in range(steps):
            x, u = ahead.take(codes[t], axis=0) + back.take(codes[steps - 1 - t], axis=0), state @ carry
            both = sigmoid(x[:, : 4 * HIDDEN] + u[:, : 4 * HIDDEN])
            stay, reset = both[:, : 2 * HIDDEN], both[:, 2 * HIDDEN :]
            fresh = np.tanh(x[:, 4 * HIDDEN :] + reset * u[:, 4 * HIDDEN :])
            if keep is not None:
                keep.append((state, stay, reset, fresh, u[:, 4 * HIDDEN :]))
            state = states[t] = fresh + stay * (state - fresh)
        states[:, :, HIDDEN:] = states[::-1, :, HIDDEN:].copy()
        weight = np.exp(np.where(real, np.clip(states @ self.p["attend"], -30, 30), -1e9))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.append((states, weight, pooled))
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, features, codes: np.ndarray, real: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``features`` describe the words that ``codes`` number."""
        keep: list = []
        vectors = self.vectors(features)
        logits = self.run(self.gates(features), codes, real, keep)
        states, weight, pooled = keep.pop()
        error = (sigmoid(logits) - target) / len(target)
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.p["attend"]
        g = {"out": error @ pooled, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", to_score, states)}
        to_states[:, :, HIDDEN:] = to_states[::-1, :, HIDDEN:].copy()

        carry, steps = self.p["carry"] * self.own_half, len(codes)
        g["carry"], to_inputs = np.zeros_like(carry), np.zeros((*codes.shape, 6 * HIDDEN), np.float32)
        to_state = np.zeros_like(states[0])
        for t in reversed(range(steps)):
            before, stay, reset, fresh, u = keep[t]
            to_state = to_state + to_states[t]
            to_fresh = to_state * (1 - stay) * (1 - fresh**2)
            to_stay = to_state * (before - fresh) * stay * (1 - stay)
            to_reset = to_fresh * u * reset * (1 - reset)
            to_x = np.hstack([to_stay, to_reset, to_fresh])
            to_u = np.hstack([to_stay, to_reset, to_fresh * reset])
            to_inputs[t] += to_x * self.forward_gates
            to_inputs[steps - 1 - t] += to_x * (1 - self.forward_gates)
            g["carry"] += before.T @ to_u
            to_state = to_state * stay + to_u @ carry.T
        g["carry"] *= self.own_half
        to_gates = summed(codes.reshape(-1), to_inputs.reshape(-1, 6 * HIDDEN), len(vectors))
        g["input"], g["shift"] = vectors.T @ to_gates, to_gates.sum(axis=0)
        to_vectors = to_gates @ self.p["input"].T
        own, grams, starts = features
        counts = np.diff(np.append(starts, len(grams)))
        words, at = self.known(own)
        g["words"] = np.zeros_like(self.p["words"])
        np.add.at(g["words"], at, to_vectors[words])
        g["grams"] = summed(grams, np.repeat(to_vectors / counts[:, None], counts, axis=0), GRAMS_HASHED) * self.known_grams[:, None]
        return g

    def window_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all windows and the text of each; a text without words is one empty word."""
        split = [text.lower().split() or [""] for text in texts]
        counts = np.array([len(words) for words in split])
        codes, known = pd.factorize(np.array([w for words in split for w in words], object))
        gates = self.gates(word_features(known.tolist()))
        first, last = windows_of(counts)
        scores = np.empty(len(first))
        for at in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            scores[part] = sigmoid(self.run(gates, *_laid_out(codes, first[part], last[part])))
        return scores, np.searchsorted(np.cumsum(counts), first, side="right")

    def scores(self, texts: list[str]) -> np.ndarray:
        out = np.zeros(len(texts))
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            scores, text = self.window_scores(texts[at : at + TEXTS_AT_ONCE])
            np.maximum.at(out, at + text, scores)
        return out


def _laid_out(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word codes (step, window) and which steps hold words; short windows repeat their last word."""
    at = first + np.arange(WINDOW)[:, None]
    return codes[np.minimum(at, last - 1)], at < last


def marks(words: np.ndarray, text: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """How surely each of ``size`` words marks toxic texts (above 0) or clean ones; 0 where that may be chance.

    This is the log odds of a text with the word being toxic, in standard
    deviations beyond ``CHANCE``.
    """
    in_text, word = np.divmod(np.unique(text * size + words), size)
    found = np.bincount(word, toxic[in_text], size)
    other = np.bincount(word, minlength=size) - found
    odds = np.log((found + 0.5) / (toxic.sum() + 1)) - np.log((other + 0.5) / (len(toxic) - toxic.sum() + 1))
    sure = odds / np.sqrt(1 / (found + 0.5) + 1 / (other + 0.5))
    return np.sign(sure) * np.clip(np.abs(sure) - CHANCE, 0, 2)


def fit(texts: list[str], toxic: np.ndarray, seed: int = 0, rate: float = 0.05, batch: int = 256) -> Network:
    random = np.random.default_rng(seed)
    split = [text.lower().split() or [""] for text in texts]
    counts = np.array([len(words) for words in split])
    codes, known = pd.factorize(np.array([w for words in split for w in words], object))
    first, last = windows_of(counts)
    text = np.searchsorted(np.cumsum(counts), first, side="right")
    seen = np.bincount(codes, minlength=len(known))
    own, grams, starts = word_features(known.tolist())
    network = Network(np.unique(own[seen >= LEAST_SEEN]), seed)
    network.known_grams = np.bincount(grams, np.repeat(seen, np.diff(np.append(starts, len(grams)))), GRAMS_HASHED) >= LEAST_SEEN
    familiar, at = network.known(own[codes])
    if len(familiar):
        network.p["words"][:, 0] += marks(at, np.repeat(np.arange(len(texts)), counts)[familiar], toxic, len(network.vocabulary))
    squares = {k: np.full_like(v, 1e-8) for k, v in network.p.items()}

    def learn(chosen: np.ndarray) -> None:
        if not len(chosen):
            return
        passes = -(-STEPS * batch // len(chosen))
        order = np.concatenate([random.permutation(chosen) for _ in range(passes)])
        for at in range(0, STEPS * batch, batch):
            part = order[at : at + batch]
            laid, real = _laid_out(codes, first[part], last[part])
            words, local = np.unique(laid, return_inverse=True)
            g = network.gradients(word_features(known[words].tolist()), local.reshape(laid.shape), real, toxic[text[part]].astype(np.float32))
            for k, square in squares.items():
                square += g[k] ** 2
                network.p[k] -= (rate * g[k] / np.sqrt(square)).astype(np.float32)

    positive = toxic[text] > 0
    chance = random.random(len(first))
    learn(np.flatnonzero(chance < np.where(positive, 0.6, 0.2)))
    for _ in range(ROUNDS):
        scores, _ = network.window_scores(texts)
        worst = np.lexsort((-scores, text))
        rank = np.empty(len(first), np.int64)
        rank[worst] = np.arange(len(first)) - np.searchsorted(text, text[worst])
        learn(np.flatnonzero((rank < WORST_WINDOWS) | ~positive & (random.random(len(first)) < 0.05)))
    return network


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Network | None:
    """Fit on up to ``max_rows`` texts of ``docs`` (doc_id, text) with a label (doc_id, toxic), those first by a hash.

    None if no text has a label.
    """
    docs = docs.where("text is not null")
    hashes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    known = hashes.join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    return fitted(docs, known, max_rows, lambda sample: fit(sample["text"].tolist(), sample["label"].to_numpy(np.int64)))


def toxicity(spark: SparkSession, text: Column | str, network: Network | None) -> Column:
    """Score of a whole text from 0 to 1; a null text counts as empty, and all are 0 without a network."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            filled = [t or "" for t in texts]
            yield pd.Series(shared.value.scores(filled) if shared.value else np.zeros(len(filled)))

    return run.asNondeterministic()(text)

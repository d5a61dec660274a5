"""Language identification by sparse multinomial logistic regression.

A text is its character n-grams, hashed into a fixed number of features and
weighted by term frequency times inverse document frequency.  The weights are
learned with the follow-the-regularised-leader rule, whose L1 penalty leaves
most of them at zero and whose L2 penalty keeps the rest small.  A temperature
fitted on rows kept back from that makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import fitted

#: Labelled rows that the classifier is fitted on at most, drawn by a hash of their text.
MAX_TRAINING_ROWS = 4000
SIZES = (1, 2, 3)
FEATURES = 1 << 15
SPREAD = 30.0  # scale of the weighted frequencies, which add up to 1 in a text
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


def grams(signs: np.ndarray) -> Iterator[np.ndarray]:
    """Feature numbers of the n-grams of each size, by their first sign."""
    for size in SIZES:
        mixed = np.full(max(len(signs) - size + 1, 0), size, np.uint32)
        for i in range(size):
            mixed = (mixed ^ signs[i : len(signs) - size + 1 + i]) * np.uint32(0x01000193)
        yield (mixed ^ (mixed >> np.uint32(15))) & np.uint32(FEATURES - 1)


def signs_of(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # feature x (weighted coefficients of each language, then the feature's idf)
    bias: np.ndarray
    temperature: float

    def logits(self, texts: list[str]) -> np.ndarray:
        """One row for each text, over its whole length."""
        sums = np.zeros((len(texts), self.table.shape[1]))
        held: list[np.ndarray] = []
        first = size = 0
        for i, text in enumerate(texts):
            held.append(signs_of(f" {text} "))
            size += len(held[-1])
            if size >= CHARS_AT_ONCE or i + 1 == len(texts):
                starts = np.cumsum([0, *map(len, held[:-1])])
                joined = np.concatenate(held)
                # Signs that n-grams share across two texts are a space and a space: they tell nothing.
                for features in grams(np.append(joined, np.full(max(SIZES) - 1, 32, np.uint32))):
                    sums[first : i + 1] += np.add.reduceat(self.table[features[: len(joined)]], starts, axis=0)
                held, first, size = [], i + 1, 0
        return SPREAD * sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9) + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        odds = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(
    texts: list[str], labels: list[str], alpha: float = 0.3, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01, passes: int = 3
) -> LanguageModel:
    """Fit on whole texts; every fifth one is kept back for the temperature."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    counted = []
    for text in texts:
        features = np.concatenate(list(grams(signs_of(f" {text} "))))
        counted.append(np.unique(features, return_counts=True))
    frequency = np.bincount(np.concatenate([f for f, _ in counted]), minlength=FEATURES)
    idf = np.log((1 + len(texts)) / (1 + frequency)) + 0.1

    k = len(languages)
    z, n = np.zeros((FEATURES + 1, k)), np.zeros((FEATURES + 1, k))  # the last row is the bias

    def weights(rows: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2)

    learned = [i for i in range(len(texts)) if i % 5 or len(texts) < 50]
    for _ in range(passes):
        for i in learned:
            rows, times = counted[i]
            value = times * idf[rows]
            rows, value = np.append(rows, FEATURES), np.append(SPREAD * value / value.sum(), 1.0)
            w = weights(rows)
            logits = value @ w
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[target[i]] -= 1
            gradient = np.outer(value, error)
            more = n[rows] + gradient**2
            z[rows] += gradient - (np.sqrt(more) - np.sqrt(n[rows])) / alpha * w
            n[rows] = more
    w = weights(np.arange(FEATURES + 1))
    table = np.hstack([w[:-1] * idf[:, None], idf[:, None]]).astype(np.float32)
    model = LanguageModel(languages, table, w[-1], 1.0)
    back = [i for i in range(len(texts)) if i % 5 == 0]
    logits, right = model.logits([texts[i] for i in back]), target[back]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(logits)[np.arange(len(back)), right] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.2, 10, 40).tolist(), key=loss)
    return model


def train(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel | None:
    """Fit on up to ``max_rows`` rows (text, lang), those first by a hash; None if no row has both."""
    rows = labelled.where("text is not null and lang is not null")
    labels = rows.select(F.xxhash64("text").alias("text_hash"), F.col("lang").alias("label"))
    return fitted(rows, labels, max_rows, lambda sample: fit(sample["text"].tolist(), sample["label"].tolist()))


def language(spark: SparkSession, text: Column | str, model: LanguageModel | None) -> Column:
    """A struct of the likeliest language and its probability.

    A null text, one without letters, and any text without a model are ``und``
    with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        known, found = shared.value, np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        lettered = [i for i, t in enumerate(texts) if known and t and (t[:1].isalpha() or any(map(str.isalpha, t)))]
        if lettered:
            chances = known.probabilities(known.logits([texts.iloc[i] for i in lettered]))
            found[lettered] = np.array(known.languages, object)[chances.argmax(axis=1)]
            score[lettered] = chances.max(axis=1)
        return pd.DataFrame({"lang_pred": found, "score": score})

    return run.asNondeterministic()(text)

"""Toxicity scores from embeddings of word parts.

A word is the bag of its character n-grams and itself, each hashed to a
bucket with an embedding. A document is the average of its words' average
embeddings, and a softmax over a linear layer gives its score. Embeddings and
layer are trained together, so a misspelling that was never seen shares the
n-grams of the word it stands for.
"""

from __future__ import annotations

import zlib
from collections import Counter
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labels import labelled_sample

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = range(3, 6)
# Word scores that each Python worker remembers, and the longest word cut into n-grams as a whole.
KNOWN_WORDS = 1 << 20
LONGEST_WORD = 100


def buckets(word: str) -> np.ndarray:
    """Buckets of a word's n-grams and of the word itself; longer words are cut into pieces of 100 characters."""
    parts = [word[i:i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)] or [""]
    grams = [f"<{p}>"[i:i + n] for p in parts for n in GRAMS for i in range(len(p) + 3 - n)] + [f"<{word}>"]
    return np.array([zlib.crc32(g.encode()) % BUCKETS for g in grams])


def _clean(word: str) -> str:
    return word.strip(punctuation).lower()


def _rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The averaging matrix (documents by buckets) as row, column and weight of its filled cells."""
    known: dict[str, np.ndarray] = {}
    rows, columns, weights = [], [], []
    for row, text in enumerate(texts):
        words = Counter(map(_clean, text.split()))
        parts = [known.get(w) if w in known else known.setdefault(w, buckets(w)) for w in words]
        if not parts:
            continue
        share = np.repeat([n / len(p) / words.total() for n, p in zip(words.values(), parts)], [len(p) for p in parts])
        used, place = np.unique(np.concatenate(parts), return_inverse=True)
        rows.append(np.full(len(used), row))
        columns.append(used)
        weights.append(np.bincount(place, share))
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return join(rows, np.int32), join(columns, np.int32), join(weights, np.float64)


def fit(texts: list[str], labels: list[int], steps: int = 80, rate: float = 0.2, decay: float = 0.03,
        least_documents: int = 5, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on texts with labels 0 or 1; returns each bucket's part of the score's logit, and the bias.

    Full-batch Adam on embeddings and layer. All of a document's buckets get
    their gradient through the same layer, so one product with the averaging
    matrix serves all dimensions. Buckets found in fewer than
    ``least_documents`` texts keep a part of 0.
    """
    y = np.asarray(labels, np.float64)
    rows, columns, weights = _rows(texts)
    used = np.bincount(columns, minlength=BUCKETS) >= least_documents
    place = np.cumsum(used) - 1
    rows, columns, weights = rows[used[columns]], place[columns[used[columns]]], weights[used[columns]]
    parts = np.zeros(BUCKETS, np.float32)
    if not used.any():
        return parts, 0.0
    n, side, rnd = int(used.sum()), np.array([-1.0, 1.0]), np.random.default_rng(seed)
    values = [rnd.normal(0, 0.01, (n, DIMENSIONS)), rnd.normal(0, 0.2, (DIMENSIONS, 2)), np.zeros(2)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        table, layer, bias = values
        logit = np.bincount(rows, weights * (table @ (layer @ side))[columns], len(y)) + bias @ side
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y) / len(y)
        pull = np.bincount(columns, weights * error[rows], n)
        gradients = [np.outer(pull, layer @ side) + decay / n * table,
                     np.outer(table.T @ pull, side) + decay / DIMENSIONS * layer, error.sum() * side]
        for value, gradient, mean, square in zip(values, gradients, means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-12)
    table, layer, bias = values
    parts[used] = table @ (layer @ side)
    return parts, float(bias @ side)


class _WordLogits(dict):
    """Part of each word in the logit, by the word as it stands in the text."""

    def __init__(self, parts: np.ndarray):
        super().__init__()
        self.parts = parts

    def __missing__(self, word: str) -> float:
        value = float(self.parts[buckets(_clean(word))].mean())
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= LONGEST_WORD:
            self[word] = value
        return value


_words: dict[int, _WordLogits] = {}  # of the last model, for all tasks of a Python worker


def logit_of(text: str | None, words: _WordLogits, bias: float) -> float:
    found = (text or "").split()
    return sum(map(words.__getitem__, found)) / max(len(found), 1) + bias


def toxicity(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The probability, by a model from ``fit``, that a text is toxic; a text without words (NULL too) gets the bias."""
    parts, bias = model
    key = zlib.crc32(parts.tobytes())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if key not in _words:
            _words.clear()
            _words[key] = _WordLogits(parts)
        logits = np.array([logit_of(t, _words[key], bias) for t in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return score(text)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          toxic_rows: int = 1500, other_rows: int = 1500,
          caution: float = 2.0) -> tuple[np.ndarray, float]:
    """``fit`` on a sample of the labelled documents, of the given sizes at most, drawn by a hash of their ids.

    A false alarm counts ``caution`` times as much as a miss.
    """
    texts, values = labelled_sample(docs, labels, label_col, {1: toxic_rows, 0: other_rows}, id_col, text_col)
    parts, bias = fit(texts, values)
    return parts, bias - float(np.log(caution))

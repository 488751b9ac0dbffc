"""Quality scores from a support vector machine on naive Bayes features.

A text's features tell which n-grams it has, each scaled by how much more
often good texts have it than bad ones (the logarithm of the ratio of smoothed
counts). A linear model with hinge loss is fitted to them by dual coordinate
descent.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labels import labelled_sample

TOKEN = re.compile(r"\w+|[^\w\s]+")
SAME = np.uint64(1)  # stands for a word that repeats the one before it
PAIR = np.uint64(0x9E3779B97F4A7C15)  # any odd number: sets the first word of a pair apart from the second
# Pieces of text whose hashes each Python worker remembers, and the longest piece worth remembering.
KNOWN_PIECES = 1 << 19
LONGEST_KNOWN = 64
Model = tuple[np.ndarray, np.ndarray, np.ndarray]


class _TokenHashes(dict):
    """64-bit hashes, as bytes, of the words and runs of punctuation in a piece of text without white space."""

    def __missing__(self, piece: str) -> bytes:
        hashes = b"".join(xxhash.xxh64_digest(t.encode()) for t in TOKEN.findall(piece))
        if len(piece) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = hashes
        return hashes


_hashes = _TokenHashes()


def ngrams(text: str | None) -> np.ndarray:
    """Ascending hashes of the words, runs of punctuation, and pairs of neighbours that a text has."""
    tokens = np.frombuffer(b"".join(map(_hashes.__getitem__, (text or "").split())), "<u8")
    repeats = np.flatnonzero(tokens[1:] == tokens[:-1]) + 1
    if len(repeats):
        tokens = tokens.copy()
        tokens[repeats] = SAME
    grams = np.sort(np.concatenate([tokens, tokens[:-1] * PAIR + tokens[1:]]))
    return grams[np.diff(grams, prepend=~grams[:1]) != 0]


def _features(grams: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``known``, which ascends, of the n-grams that it has."""
    if not len(known):
        return np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return places[known[places] == grams]


def fit(texts: list[str], labels: list[int], cost: float = 1.0, epochs: int = 20, least_documents: int = 3,
        seed: int = 7) -> Model:
    """Train on texts with labels 0 or 1; returns the n-grams' hashes, scales, and weights with the bias last.

    Each text's features are scaled to length 1. N-grams of fewer than
    ``least_documents`` texts are left out.
    """
    grams = [ngrams(t) for t in texts]
    known, found = np.unique(np.concatenate([np.zeros(0, "<u8"), *grams]), return_counts=True)
    known = known[found >= least_documents]
    rows = [_features(g, known) for g in grams]
    sign = np.where(np.asarray(labels) > 0, 1.0, -1.0)
    totals = {}
    for side in (1.0, -1.0):
        own = [r for r, s in zip(rows, sign) if s == side]
        found = 1 + np.bincount(np.concatenate([np.zeros(0, np.int64), *own]), minlength=len(known))
        totals[side] = found / (len(own) + 2)
    scales = np.log(totals[1.0] / totals[-1.0])
    weights, dual = np.zeros(len(known) + 1), np.zeros(len(rows))
    values = [scales[r] / max(np.linalg.norm(scales[r]), 1e-9) for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    rnd = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rnd.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            moved = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            change = (moved - dual[i]) * sign[i]
            dual[i] = moved
            weights[rows[i]] += change * values[i]
            weights[-1] += change
    return known, scales, weights


def margin(text: str | None, model: Model) -> float:
    """Distance from the boundary: above 0 for good texts. A text without known n-grams gets the bias."""
    known, scales, weights = model
    found = _features(ngrams(text), known)
    values = scales[found]
    return float(weights[found] @ values / max(np.linalg.norm(values), 1e-9) + weights[-1])


def quality(text: Column, model: Model) -> Column:
    """A score from 0 to 1 by a model from ``fit``: the logistic function of twice the margin."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-2 * np.array([margin(t, model) for t in texts], np.float64))))

    return score(text)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
          good_rows: int = 2000, bad_rows: int = 2000) -> Model:
    """``fit`` on a sample of the labelled documents, of the given sizes at most, drawn by a hash of their ids."""
    texts, values = labelled_sample(docs, labels, label_col, {1: good_rows, 0: bad_rows}, id_col, text_col)
    return fit(texts, values)

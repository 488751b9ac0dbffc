"""Fingerprints of documents that add up over their paragraphs.

A paragraph (a line of text) is hashed to a wide vector of numbers, and a
document's fingerprint is the sum of its paragraphs' vectors, each number
modulo a power of two. The order of paragraphs does not matter, and inserting
or deleting one adds or subtracts its vector without reading the rest.

A vector has two parts. ``EXACT`` numbers modulo 2**64 come from a BLAKE2 hash
of the whole paragraph and decide equality. ``ROUGH`` numbers modulo 2**32
count the paragraph's 16-byte pieces with random signs; the angle between two
sums estimates how much text two documents share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = 8
ROUGH = 128
PIECE = 16
GAP = b"\0" * (PIECE - 1)
# Bytes whose pieces are hashed at once, which bounds the memory a very long text takes.
BLOCK = 1 << 18
# Odd multipliers of the two halves of a piece (the fractional parts of the golden ratio and of the root of 3).
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBB67AE8584CAA73B)


def _rough(text: bytes) -> np.ndarray:
    """Signed counts of the 16-byte pieces inside each paragraph; one shorter than that is a piece itself."""
    data = b"\0" + text.replace(b"\n", GAP) + GAP
    sums = np.zeros(2 * ROUGH, np.int64)
    for at in range(0, len(data) - PIECE, BLOCK):
        part = data[at:at + BLOCK + PIECE]
        n = len(part) - PIECE
        filled = np.frombuffer(part, np.uint8) != 0
        counted = filled[1:n + 1] & (filled[PIECE:] | ~filled[:n])
        words = np.ndarray((n + 8,), "<u8", part, offset=1, strides=(1,))
        keys = (words[:n] * FIRST) ^ (words[8:] * SECOND)
        keys = (keys ^ (keys >> np.uint64(29))) * FIRST
        sums += np.bincount((keys[counted] >> np.uint64(56)).astype(np.int64), minlength=2 * ROUGH)
    return (sums[:ROUGH] - sums[ROUGH:]).astype("<u4")


def text_vector(text: bytes | None) -> bytes:
    """The fingerprint of a text; NULL counts as empty, which is one empty paragraph."""
    text = text or b""
    digests = b"".join(hashlib.blake2b(p, digest_size=8 * EXACT).digest() for p in text.split(b"\n"))
    exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(axis=0, dtype="<u8")
    return exact.tobytes() + _rough(text).tobytes()


def _parts(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(fingerprint, "<u8", EXACT), np.frombuffer(fingerprint, "<u4", ROUGH, 8 * EXACT)


def combine(fingerprint: bytes, paragraphs: bytes, sign: int = 1) -> bytes:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) paragraphs whose fingerprint is given."""
    with np.errstate(over="ignore"):
        return b"".join((a + b if sign > 0 else a - b).tobytes() for a, b in zip(_parts(fingerprint), _parts(paragraphs)))


def likeness_of(a: bytes, b: bytes) -> float:
    """Estimated share of text that two documents have in common: 1 for equal fingerprints, near 0 for unrelated ones.

    This is the cosine of the rough parts, with a standard error of about 0.09.
    """
    if a == b:
        return 1.0
    x, y = (_parts(v)[1].view("<i4").astype(np.float64) for v in (a, b))
    norm = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / norm, 0, 1)) if norm else 0.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text (576 bytes). Equal texts, and texts with the same paragraphs, have equal ones."""
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_vector(t) for t in texts], dtype=object)

    return of(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """``likeness_of`` two fingerprint columns; NULL if one is NULL."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in zip(left, right)],
                         dtype="float64")

    return of(a, b)

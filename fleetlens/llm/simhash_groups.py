"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has a bit for each of the 64 bits of a shingle's XXH64: it is 1
if that bit is set in over half of the document's shingles. Two documents are
linked when their fingerprints differ in at most ``max_distance`` bits, and a
group is everything that links reach.

Links are found with deletion-variant signatures. With ``max_distance``
differing bits and ``max_distance // 2 + 1`` segments, some segment differs in
at most one bit. So every fingerprint is indexed under each of its segments as
it is, and under each of their variants with one bit deleted; an equality join
on these keys meets every linked pair, and the distance over all bits decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.graph_algorithms import component_labels
from fleetlens.session import checkpoint

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def _bit_majority(words: list[bytes], shingle: int) -> int:
    """The fingerprint of a word list as a signed 64-bit number; 0 without words."""
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        block = words[at:min(at + BLOCK, n) + shingle - 1]
        parts = zip(*(block[i:] for i in range(shingle))) if len(block) >= shingle else [block]
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, HASH_SEED) for p in map(b" ".join, parts)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text's word shingles as a signed long.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time, a text of fewer words than ``shingle`` is one shingle, and
    a text without words (NULL too) has fingerprint 0.
    """
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_bit_majority((t or b"").lower().split(), shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(src, dst): every pair of different values of column ``fp`` that differ in 1 to ``max_distance`` bits.

    ``fp`` must hold each value once. Of the two fingerprints that differ in a
    deleted bit, one has it set and the other has not, so each side of the join
    holds half of the variants and equal segments meet only under their own key.
    """
    segments = max_distance // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    keys = []
    for low, high in zip(bounds, bounds[1:]):
        segment = (1 << high) - (1 << low)
        for deleted in [0, *(1 << i for i in range(low, high))]:
            keys.append(F.struct(F.lit(len(keys)).alias("id"), F.lit(signed(segment & ~deleted)).alias("kept"),
                                 F.lit(signed(deleted)).alias("deleted")))
    variants = fingerprints.select("fp", F.explode(F.array(*keys)).alias("k"))
    bit = F.col("fp").bitwiseAND(F.col("k.deleted"))
    # A 64-bit hash of key and kept bits: a collision costs a comparison, never a wrong link.
    key = F.xxhash64("k.id", F.col("fp").bitwiseAND(F.col("k.kept"))).alias("key")
    unset = variants.where(bit == 0).select(key, F.col("fp").alias("src"))
    present = variants.where((bit != 0) | (F.col("k.deleted") == 0)).select(key, F.col("fp").alias("dst"))
    distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    # Either side has dozens of rows for each fingerprint, which the planner's estimate misses: they must not be broadcast.
    found = unset.join(present.hint("merge"), (unset["key"] == present["key"]) & distance.between(1, max_distance))
    return found.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``; other columns are ignored.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the least id
    in the group, the row's own included. Rows with equal texts share a
    fingerprint and a group; repeated rows are returned as often as they come.
    Texts without words form one group. A NULL id gets a group like any other
    row and never names one, so a group of NULL ids only has a NULL
    ``component_id``. An empty table gives an empty result.
    """
    rows = checkpoint(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle).alias("fp")))
    values = rows.groupBy("fp").agg(F.min("id").alias("least"))
    groups = component_labels(fingerprint_links(values, max_distance))
    labelled = values.join(groups.hint("merge"), values["fp"] == groups["id"], "left").select(
        "fp", "least", F.coalesce("component_id", "fp").alias("root"))
    roots = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    named = labelled.join(roots.hint("merge"), "root").select("fp", "component_id")
    return rows.join(named.hint("merge"), "fp").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                                         "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group: the one with the least id.

    Rows that repeat this id are reduced to one. Rows with a NULL id cannot be
    told apart and stay.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle, max_distance)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").select(*[f"`{c}`" for c in docs.columns])
    return named.dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))

"""Labelled documents to train on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: dict[int, int], id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows[label]`` documents of each label, those with the least hashes of their ids.

    The ids are drawn from the table of labels, and their bounded number is
    what is broadcast to the documents and what reaches the driver.
    """
    named = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    drawn = reduce(DataFrame.unionByName, [named.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(n)
                                           for label, n in rows.items()])
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = texts.join(F.broadcast(drawn), "_id")
    chosen = sorted((r["_id"], r["_text"] or "", r["_label"]) for r in found.collect())
    return [text for _, text, _ in chosen], [label for *_, label in chosen]

"""Jobs over a folder of corpus tables (documents, labels, pages, benchmark), one function per result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import (collocations, decontamination, license_scan, main_text, mixture, pitman_yor, quality,
                           simhash_groups, token_counts, token_files, toxicity)
from fleetlens.session import work_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _remainder(modulus: int):
    """The CRC-32 of a document's id as text, modulo ``modulus``, which splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def _scored(docs: DataFrame, held_out, score) -> DataFrame:
    rows = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): the probability that a document is toxic; a fifth is never learnt from."""
    docs, held_out = _documents(spark, root), _remainder(5) == 0
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return _scored(docs, held_out, toxicity.toxicity(F.col("text"), model))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): how likely a document is of good quality; a third is never learnt from."""
    docs, held_out = _documents(spark, root), _remainder(3) == 1
    model = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return _scored(docs, held_out, quality.quality(F.col("text"), model))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score); a seventh of the documents is never learnt from."""
    docs, held_out = _documents(spark, root), _remainder(7) == 2
    scores = pitman_yor.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default the byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): the length of every document, and whether it has more than ``limit`` tokens."""
    counts = token_counts.token_counts(_documents(spark, root), tokenizer_path(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the token files written for it.

    Each document ends with id 2. The files stay under the session's
    checkpoint folder, in a new folder for each call.
    """
    path = work_path(spark, "tokens", uuid.uuid4().hex)
    token_files.write_token_files(_documents(spark, root), path, tokenizer_path(), end_id=2)
    return token_files.token_index(spark.read.orc(path))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): SimHash over three-word shingles, linked at up to three differing bits."""
    return simhash_groups.simhash_groups(_documents(spark, root), shingle=3, max_distance=3)


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight, slope): sources by code point, NULL last, weigh 3, 1, 2 and so on.

    Sources of weight 3 are read more at the start of training, those of weight 2 towards its end.
    """
    place = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3))
    pick = lambda *values: F.element_at(F.array(*map(F.lit, values)), place + 1)
    return docs.select("source").distinct().select("source", pick(3.0, 1.0, 2.0).alias("weight"),
                                                   pick(-0.5, 0.0, 0.5).alias("slope"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, position) in training order.

    The mixture has one and a half times the words of all documents, at most
    twice those of a source. ``position`` is the time, from 0 to 1, at which a
    document is due first; it is NULL for those that are not taken, which come last.
    """
    docs = _documents(spark, root)
    plan = mixture.plan_mixture(docs, source_weights(docs), total=1.5, limit=2.0)
    return plan.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target", "_mix.taken",
                       F.get("_mix.positions", F.lit(0)).alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated): shared passages of ten words or more.

    ``items_sha256`` hashes the comma-joined ids of the items found.
    """
    found = decontamination.benchmark_overlap(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, license, containment): documents that hold at least 0.8 of the shingles of a licence notice."""
    return license_scan.scan_licenses(_documents(spark, root), license_scan.notices(spark), similarity=0.8)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, root), least=30, top=2000)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    found = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.train(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

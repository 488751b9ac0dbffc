"""The training corpus from raw documents: filter, de-duplicate, decontaminate, mix and tokenise.

Each stage takes the documents that the one before kept and the folder of the
other tables. Its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, mixture, quality, queries, simhash_groups, token_files
from fleetlens.session import work_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones among them, does not reject."""
    model = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality.quality(F.col("text"), model) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates."""
    return simhash_groups.keep_one_per_group(docs, shingle=3, max_distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One and a half times the words of the documents, by source weights, in training order; documents repeat as often as taken."""
    return mixture.mix_documents(docs, queries.source_weights(docs), total=1.5, limit=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the token files written for the documents, which stay in the order of their files."""
    path = work_path(spark, "corpus-tokens", uuid.uuid4().hex)
    # Names of part files ascend with their numbers, which have more digits from 100,000 on.
    name = F.col("_metadata.file_name")
    token_files.write_token_files(docs, path, queries.tokenizer_path(), end_id=2,
                                  order=[F.length(name), name, F.col("_metadata.row_index")])
    return token_files.token_index(spark.read.orc(path))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; results of stages stay under the session's checkpoint folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

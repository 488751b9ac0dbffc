"""Writers for reports, graph documents and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Folders that one task writes in turn. Each costs the same however short its text, so rows and not bytes are shared out.
FOLDERS_PER_TASK = 500


def write_per_key_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """One text line per key under ``<path>/<key>=<value>/``; a rerun replaces only its own keys.

    Dynamic partition overwrite is Spark's: only the key folders present in
    ``df`` are replaced, and a key without rows gets no folder. ``df`` is read
    twice, the first time to count its rows.
    """
    (df.select(F.col(value).cast("string").alias("value"), F.col(key))
     .repartition(max(1, -(-df.count() // FOLDERS_PER_TASK)), key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     # Tasks move their own files to the staging folder, from where the whole job's folders are put in place.
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy(key).text(path))


def read_per_key_text(spark: SparkSession, key: str, path: str) -> DataFrame:
    """Read back what ``write_per_key_text`` wrote: (value, key), both strings."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(key, T.StringType())])
    return spark.read.schema(schema).text(path)


def write_cpu_report(averages: DataFrame, path: str) -> None:
    """The bare utilisation number of each VM as one text line, one folder per VM."""
    write_per_key_text(averages, "resource_id", "cpu_utilization", path)


def write_graph_documents(documents: DataFrame, path: str) -> None:
    """Each target's JSON document as one line, one folder per target VM."""
    write_per_key_text(documents, "target_vm", "document", path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines of all rows, replacing the previous output folder."""
    df.write.mode("overwrite").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A Parquet table replacing the previous one."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_split(df: DataFrame, problem: str, clean_path: str, quarantine_path: str, only_quarantined: tuple[str, ...] = ()) -> None:
    """Rows without a problem to the clean table (problem column dropped); the rest, with the reason, to quarantine."""
    df.where(F.col(problem).isNull()).drop(problem, *only_quarantined).write.mode("overwrite").parquet(clean_path)
    df.where(F.col(problem).isNotNull()).write.mode("overwrite").parquet(quarantine_path)

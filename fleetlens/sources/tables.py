"""Reading the telemetry tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES, conform


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check it against the declared schema.

    Only the declared columns are kept, so later projections prune the scan
    to what each query needs.
    """
    df = spark.read.parquet(table_path(root, name))
    return conform(df, TABLES[name], name)


class Tables:
    """Lazy accessor for the tables under one data root: ``Tables(spark, root).packets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        # One DataFrame per table: the footer is read and checked once, and
        # repeated uses of a table share one relation in the plan.
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

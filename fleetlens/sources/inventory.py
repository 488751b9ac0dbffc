"""Inventory sources: the id, owner and interface maps from files or a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES, conform
from fleetlens.sources.tables import read_table


# The column by whose ranges a table is read in parallel; its texts start with hexadecimal digits.
KEYS = {"vm_info": "resource_id", "vm_ids": "resource_id", "vm_macs": "mac"}


def key_ranges(column: str, parts: int) -> list[str]:
    """SQL conditions that split a table by the leading hexadecimal digits of a text column.

    Every row meets exactly one of them, NULL included, however the database orders texts.
    """
    bounds = [f"{(i << 16) // parts:04x}" for i in range(1, parts)]
    if not bounds:
        return ["1 = 1"]
    middle = [f"{column} >= '{a}' AND {column} < '{b}'" for a, b in zip(bounds, bounds[1:])]
    return [f"{column} < '{bounds[0]}' OR {column} IS NULL", *middle, f"{column} >= '{bounds[-1]}'"]


def read_inventory(spark: SparkSession, name: str, root: str | None = None, jdbc_url: str | None = None,
                   properties: dict[str, str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``vm_info``, ``vm_ids`` or ``vm_macs`` from Parquet under ``root`` or from a JDBC table.

    JDBC reads use the table name as is, and read ``num_partitions`` ranges of
    its key at the same time. The declared columns are checked either way so a
    renamed or retyped column fails early.
    """
    if jdbc_url:
        df = spark.read.jdbc(jdbc_url, name, predicates=key_ranges(KEYS[name], num_partitions or 1), properties=dict(properties or {}))
        return conform(df, TABLES[name], name)
    if root is None:
        raise ValueError("give either root or jdbc_url")
    return read_table(spark, root, name)


def read_vm_info(spark: SparkSession, **source) -> DataFrame:
    """Owner project, user and hypervisor host per VM."""
    return read_inventory(spark, "vm_info", **source)


def read_vm_ids(spark: SparkSession, **source) -> DataFrame:
    """Resource id to numeric vertex id."""
    return read_inventory(spark, "vm_ids", **source)


def read_vm_macs(spark: SparkSession, **source) -> DataFrame:
    """Interface address to resource id."""
    return read_inventory(spark, "vm_macs", **source)

"""Inventory operators: one row per key before any join, snapshots and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import json_text
from fleetlens.operators.common import least_row_per_key

INFO_ORDER = ["project", "user_name", "hostname"]


def vm_info_dedup(vm_info: DataFrame) -> DataFrame:
    """One row per resource_id (exact text): the least by (project, user_name, hostname), NULL first."""
    return least_row_per_key(vm_info.select("resource_id", *INFO_ORDER), ["resource_id"], INFO_ORDER)


def vm_ids_dedup(vm_ids: DataFrame) -> DataFrame:
    """One row per resource_id; repeated rows of the id map are copies."""
    return vm_ids.select("resource_id", "id").dropDuplicates(["resource_id"])


def vm_macs_dedup(vm_macs: DataFrame) -> DataFrame:
    """One row per lower-cased MAC with its VM."""
    return (vm_macs.select(F.lower("mac").alias("mac"), "resource_id")
            .dropDuplicates(["mac"]))


def inventory_drift(samples: DataFrame, vm_info: DataFrame) -> DataFrame:
    """(resource_id, attribute, reported, recorded): what a VM's newest samples say where the inventory disagrees.

    Each attribute has its own newest sample, the last that holds it, and all of
    them come from one partial aggregation. Texts are compared exactly.
    """
    reported = {"project": F.col("project_id"), "user_name": F.col("user_id"), "hostname": json_text("resource_metadata", "instance_host")}
    rows = samples.where(F.col("resource_id").isNotNull()).select(
        "resource_id", "timestamp", "recorded_at", "message_id", *[c.alias(name) for name, c in reported.items()])
    newest = rows.groupBy("resource_id").agg(*[
        F.max(F.when(F.col(name).isNotNull(), F.struct("timestamp", "recorded_at", "message_id", name)))[name].alias(f"new_{name}")
        for name in reported])
    both = newest.join(vm_info_dedup(vm_info), "resource_id", "left")
    each = both.select("resource_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(f"new_{name}").alias("reported"), F.col(name).alias("recorded")) for name in reported])))
    return each.where(F.col("reported").isNotNull() & ~F.col("reported").eqNullSafe(F.col("recorded")))


def inventory_snapshot(vm_ids: DataFrame, vm_info: DataFrame, vm_macs: DataFrame) -> DataFrame:
    """One row per VM of the id map with owner, host and number of distinct interfaces."""
    macs = (vm_macs.select("resource_id", F.lower("mac").alias("mac"))
            .groupBy("resource_id").agg(F.count_distinct("mac").alias("mac_count")))
    return (vm_ids_dedup(vm_ids)
            .join(vm_info_dedup(vm_info), "resource_id", "left")
            .join(macs, "resource_id", "left")
            .select("resource_id", "id", *INFO_ORDER,
                    F.coalesce("mac_count", F.lit(0)).cast("long").alias("mac_count")))


def merge_attributes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert (project, user_name, hostname) by resource_id: matched rows take the source's values
    (NULLs included), unmatched source rows are inserted with a NULL id, other target rows stay.

    Expressed as one full outer join, which is what a MERGE INTO compiles to.
    """
    t = target.alias("t")
    s = source.select("resource_id", *INFO_ORDER).alias("s")
    joined = t.join(s, F.col("t.resource_id") == F.col("s.resource_id"), "full_outer")
    matched = F.col("s.resource_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("t.resource_id"), F.col("s.resource_id")).alias("resource_id"),
        F.col("t.id").alias("id"),
        *[F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in INFO_ORDER])

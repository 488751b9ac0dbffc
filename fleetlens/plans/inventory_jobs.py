"""Jobs over the inventory maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import inventory
from fleetlens.session import checkpoint, work_path
from fleetlens.sources import sinks
from fleetlens.sources.inventory import read_inventory
from fleetlens.sources.tables import Tables, read_table


def vm_info_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One inventory row per VM."""
    return inventory.vm_info_dedup(Tables(spark, root).vm_info)


def vm_inventory_snapshot(spark: SparkSession, root: str, jdbc_url: str | None = None,
                          properties: dict[str, str] | None = None, out_path: str | None = None) -> DataFrame:
    """Id, owner, host and interface count per VM, from files or a database, written as a table."""
    src = {} if jdbc_url else {"root": root}
    maps = {n: read_inventory(spark, n, jdbc_url=jdbc_url, properties=properties, **src)
            for n in ("vm_ids", "vm_info", "vm_macs")}
    snap = inventory.inventory_snapshot(maps["vm_ids"], maps["vm_info"], maps["vm_macs"])
    path = out_path or work_path(spark, "vm_inventory_snapshot")
    sinks.write_table(snap, path)
    return spark.read.parquet(path)


def vm_inventory_merge(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Upsert owner and host attributes into an id-keyed inventory table and return the merged table.

    The table starts as one row per VM of the id map with NULL attributes; a
    second run with the same source leaves it as it is.
    """
    t = Tables(spark, root)
    path = table_path or work_path(spark, "vm_inventory")
    target = (t.vm_ids.select("resource_id", "id").dropDuplicates(["resource_id"])
              .select("resource_id", "id", *[F.lit(None).cast("string").alias(c) for c in inventory.INFO_ORDER]))
    sinks.write_table(target, path)
    return merge_into(spark, path, inventory.vm_info_dedup(t.vm_info))


def merge_into(spark: SparkSession, table_path: str, source: DataFrame) -> DataFrame:
    """Merge ``source`` into the Parquet table at ``table_path`` and replace it with the result.

    The merged rows are checkpointed first, so the overwrite never reads the
    files it is replacing.
    """
    current = spark.read.parquet(table_path)
    merged = checkpoint(inventory.merge_attributes(current, source))
    sinks.write_table(merged, table_path)
    return spark.read.parquet(table_path)


def inventory_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Owners and hosts in the inventory that the VMs' own samples contradict."""
    return inventory.inventory_drift(read_table(spark, root, "meter_samples"), Tables(spark, root).vm_info)

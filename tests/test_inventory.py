"""Inventory de-duplication, merge and snapshot on hand-made rows."""

from __future__ import annotations

from fleetlens.operators import inventory
from fleetlens.plans import inventory_jobs
from tests.conftest import data_dir
from tests.rows import SCHEMAS, table


def test_least_row_wins_with_nulls_first(spark):
    info = table(spark, SCHEMAS["vm_info"], [
        dict(resource_id="a", project="p2", user_name="u", hostname="h"),
        dict(resource_id="a", project=None, user_name="u", hostname="h2"),
        dict(resource_id="A", project="p1", user_name="u", hostname="h"),   # another VM: ids are exact
    ])
    got = {r.resource_id: (r.project, r.hostname) for r in inventory.vm_info_dedup(info).collect()}
    assert got == {"a": (None, "h2"), "A": ("p1", "h")}


def test_merge_updates_inserts_and_is_idempotent(spark, scratch):
    target = spark.createDataFrame([("a", 1, None, None, None), ("b", 2, "old", "u", "h")],
                                   "resource_id string, id long, project string, user_name string, hostname string")
    source = table(spark, SCHEMAS["vm_info"], [dict(resource_id="a", project="p", user_name=None, hostname="h"),
                                               dict(resource_id="c", project="q", user_name="v", hostname="k")])
    path = f"{scratch}/inv"
    target.write.parquet(path)
    once = sorted(tuple(r) for r in inventory_jobs.merge_into(spark, path, source).collect())
    twice = sorted(tuple(r) for r in inventory_jobs.merge_into(spark, path, source).collect())
    assert once == twice == [("a", 1, "p", None, "h"), ("b", 2, "old", "u", "h"), ("c", None, "q", "v", "k")]


def test_snapshot_replaces_previous_table(spark, scratch):
    root = f"{data_dir()}/sf0.01"
    first = inventory_jobs.vm_inventory_snapshot(spark, root, out_path=f"{scratch}/snap").count()
    second = inventory_jobs.vm_inventory_snapshot(spark, root, out_path=f"{scratch}/snap").count()
    assert first == second > 0


def test_named_inventory_readers(spark):
    from fleetlens.sources.inventory import read_vm_ids, read_vm_info, read_vm_macs
    root = f"{data_dir()}/sf0.01"
    assert read_vm_info(spark, root=root).columns == ["resource_id", "project", "user_name", "hostname"]
    assert read_vm_ids(spark, root=root).columns == ["resource_id", "id"]
    assert read_vm_macs(spark, root=root).columns == ["mac", "resource_id"]

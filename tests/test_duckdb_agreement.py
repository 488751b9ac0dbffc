"""Every job with a DuckDB statement returns the same rows as DuckDB, on regular and dirty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import graph_jobs, inventory_jobs, meter_jobs, duckdb_sql, rule_jobs
from fleetlens.sources import meter_store
from fleetlens.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


def _store_window(spark, root, scratch):
    meter_store.write_meter_store(read_table(spark, root, "meter_samples"), f"{scratch}/store")
    return meter_store.read_meter_window(spark, f"{scratch}/store", "cpu_util", "2026-05-05 00:15:00",
                                         dt.timedelta(hours=1))


def _cpu_report(spark, root, scratch):
    meter_store.write_meter_store(read_table(spark, root, "meter_samples"), f"{scratch}/store")
    targets = read_table(spark, root, "vm_ids").select("resource_id").distinct()
    return meter_jobs.cpu_report_from_store(spark, f"{scratch}/store", targets, f"{scratch}/report")


JOBS = {
    "cpu_utilization_report": _cpu_report,
    "meter_store_read_window": _store_window,
    "meter_store_write": lambda s, r, d: meter_jobs.meter_store_write(s, r, f"{d}/store"),
    "meter_sample_validation": lambda s, r, d: meter_jobs.meter_sample_validation(s, r, f"{d}/c", f"{d}/q"),
    "flow_samples_validation": lambda s, r, d: graph_jobs.flow_samples_validation(s, r, f"{d}/c", f"{d}/q"),
    "resolve_targets": lambda s, r, d: graph_jobs.resolve_targets(s, r, unknown_path=f"{d}/unknown"),
    "vm_inventory_snapshot": lambda s, r, d: inventory_jobs.vm_inventory_snapshot(s, r, out_path=f"{d}/snap"),
    "vm_inventory_merge": lambda s, r, d: inventory_jobs.vm_inventory_merge(s, r, table_path=f"{d}/inv"),
}
for module in (meter_jobs, graph_jobs, rule_jobs, inventory_jobs):
    for name in duckdb_sql.names():
        if name not in JOBS and getattr(getattr(module, name, None), "__module__", None) == module.__name__:
            JOBS[name] = (lambda f: lambda s, r, d: f(s, r))(getattr(module, name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", duckdb_sql.names())
def test_matches_duckdb(spark, scratch, name, folder):
    root = f"{data_dir()}/{folder}"
    df = JOBS[name](spark, root, scratch)
    cols, expected = duckdb_rows(root, duckdb_sql.statement(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)

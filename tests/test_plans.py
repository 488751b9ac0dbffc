"""Physical-plan checks: pushed filters, pruned columns, no Python evaluation or pairwise joins in batch jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetlens.plans import graph_jobs, inventory_jobs, meter_jobs, rule_jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_meter_filters_reach_the_scan(spark):
    plan = _plan(meter_jobs.meter_readings(spark, f"{data_dir()}/sf0.01"))
    assert "EqualTo(counter_name,cpu_util)" in plan and "IsNotNull(resource_id)" in plan
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThanOrEqual(timestamp" in plan
    assert "ReadSchema: struct<resource_id:string,counter_name:string,counter_volume:double,timestamp:timestamp_ntz>" in plan


def test_syn_rule_shuffles_once(spark):
    plan = _plan(rule_jobs.syn_flood_alerts(spark, f"{data_dir()}/sf0.01"))
    assert plan.count("Arguments: hashpartitioning(") == 1
    assert "EqualTo(protocol,tcp)" in plan and "EqualTo(tcp_flags,2)" in plan


BATCH_JOBS = [
    meter_jobs.meter_average, meter_jobs.cpu_hourly_average, meter_jobs.cpu_sliding_average,
    meter_jobs.vm_cpu_enriched, meter_jobs.cumulative_meter_rates, meter_jobs.latest_meter_value,
    graph_jobs.vm_edges, graph_jobs.vm_vertices, graph_jobs.one_hop_neighbors, graph_jobs.reciprocal_links,
    graph_jobs.neighborhood_links, graph_jobs.neighborhood_vertices, graph_jobs.cross_project_traffic,
    graph_jobs.project_traffic_hourly, meter_jobs.vm_network_rates, rule_jobs.unmatched_traffic_summary,
    graph_jobs.external_traffic, graph_jobs.unresolved_macs, graph_jobs.vm_traffic_hourly,
    rule_jobs.content_alerts, rule_jobs.packet_verdicts, rule_jobs.security_group_audit,
    rule_jobs.flood_source_episodes, rule_jobs.host_allow_rules, inventory_jobs.vm_info_dedup,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm_without_pairwise_joins(spark, job):
    plan = _plan(job(spark, f"{data_dir()}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad

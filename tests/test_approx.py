"""Sketch-based jobs against exact values computed from the same tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from fleetlens.operators.forecast import hourly_forecast
from fleetlens.plans import graph_jobs, meter_jobs, rule_jobs
from fleetlens.sources.tables import read_table
from tests.conftest import data_dir

def ROOT() -> str:
    return f"{data_dir()}/odd"


def test_distinct_peers_within_tolerance(spark):
    flows = read_table(spark, ROOT(), "flow_samples")
    s, d = F.lower("src_mac"), F.lower("dst_mac")
    pairs = flows.select(s.alias("mac"), d.alias("peer")).unionByName(flows.select(d.alias("mac"), s.alias("peer")))
    exact = {r.mac: r.n for r in pairs.groupBy("mac").agg(
        F.count_distinct(F.when(F.col("peer") != F.col("mac"), F.col("peer"))).alias("n")).collect()}
    est = {r.mac: r.estimated_peers for r in graph_jobs.approx_distinct_peers(spark, ROOT()).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= max(0.05 * exact[m], 1) for m in exact)


def test_distinct_sources_within_tolerance(spark):
    p = read_table(spark, ROOT(), "packets")
    exact = {(r.dst_ip, r.h): r.n for r in p.groupBy("dst_ip", F.window("ts", "1 hour").start.alias("h")).agg(
        F.count_distinct("src_ip").alias("n")).collect()}
    got = rule_jobs.approx_distinct_sources_per_host(spark, ROOT()).collect()
    assert len(got) == len(exact)
    assert all(abs(r.estimated_sources - exact[(r.dst_ip, r.hour_start)]) <= max(0.05 * exact[(r.dst_ip, r.hour_start)], 1)
               for r in got)


def _rank_ok(values, q, v):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_cpu_percentiles_rank_condition(spark):
    s = read_table(spark, ROOT(), "meter_samples").where(
        (F.col("counter_name") == "cpu_util") & F.col("resource_id").isNotNull() & F.col("counter_volume").isNotNull())
    values = {r.resource_id: r.v for r in s.groupBy("resource_id").agg(F.collect_list("counter_volume").alias("v")).collect()}
    for r in meter_jobs.cpu_percentiles_approx(spark, ROOT()).collect():
        v = values[r.resource_id]
        assert r.sample_count == len(v)
        assert _rank_ok(v, 0.5, r.p50) and _rank_ok(v, 0.95, r.p95)


def test_pair_percentiles_rank_condition(spark):
    f = read_table(spark, ROOT(), "flow_samples").where(F.col("bandwidth").isNotNull())
    values = {(r.s, r.d): r.v for r in f.groupBy(F.lower("src_mac").alias("s"), F.lower("dst_mac").alias("d")).agg(
        F.collect_list("bandwidth").alias("v")).collect()}
    for r in graph_jobs.pair_bandwidth_percentiles_approx(spark, ROOT()).collect():
        v = values[(r.src_mac, r.dst_mac)]
        assert r.sample_count == len(v) and r.max_bandwidth == max(v) and _rank_ok(v, 0.99, r.p99)


def test_forecast_is_defined_for_every_vm_with_history(spark):
    fc = meter_jobs.cpu_usage_forecast(spark, ROOT())
    hourly = meter_jobs.cpu_hourly_average(spark, ROOT())
    assert fc.count() == hourly.select("resource_id").distinct().count()
    assert fc.where(F.col("forecast_cpu").isNull() | (F.col("forecast_cpu") < 0)).count() == 0


def test_forecast_of_held_out_hours_is_no_worse_than_simpler_ones(spark):
    hourly = meter_jobs.cpu_hourly_average(spark, f"{data_dir()}/sf0.1").persist()
    first = hourly.agg(F.min("hour_start")).first()[0]
    for hours in (18, 30, 42):
        until = first + dt.timedelta(hours=hours)
        past = hourly.where(F.col("hour_start") < F.lit(until))
        means = past.groupBy("resource_id").agg(F.avg("cpu_utilization").alias("mean"))
        error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("cpu_utilization")))
        both = hourly.where(F.col("hour_start") == F.lit(until)).join(hourly_forecast(past), "resource_id").join(means, "resource_id")
        ours, last, mean = both.agg(error("forecast_cpu"), error("last_hour_cpu"), error("mean")).first()
        assert ours < 0.9 * last and ours < 1.005 * mean
    hourly.unpersist()

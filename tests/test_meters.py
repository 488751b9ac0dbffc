"""Meter averages, windows and rollups on hand-made samples."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import meters
from fleetlens.schemas import SchemaMismatch, check_schema, METER_SAMPLES
from tests.rows import sample, samples, ts

AS_OF = "2024-01-02 00:15:00"


def _base(spark):
    return samples(spark, [
        sample("a", "cpu_util", 50.0, "2024-01-01 23:14:59"),      # in the 2 h window only
        sample("a", "cpu_util", 10.0, "2024-01-01 23:15:00"),      # start is inclusive
        sample("a", "cpu_util", None, "2024-01-01 23:59:59"),      # counts as zero
        sample("a", "cpu_util", 20.0, "2024-01-02 00:15:00"),      # end is inclusive
        sample("a", "cpu_util", 99.0, "2024-01-02 00:15:00.500000"),  # just too late
        sample("a", "memory", 512.0, "2024-01-02 00:00:00"),
        sample("a", "CPU_util", 512.0, "2024-01-02 00:00:00"),     # other case: another meter
        sample("b", "cpu_util", 40.0, "2024-01-02 00:00:00"),
        sample(None, "cpu_util", 40.0, "2024-01-02 00:00:00"),     # no id: ignored
    ])


def test_one_hour_average_counts_null_as_zero(spark):
    got = {r.resource_id: r.cpu_utilization for r in meters.cpu_utilization(_base(spark), AS_OF).collect()}
    assert got == {"a": 10.0, "b": 40.0}


def test_skip_nulls_and_two_hours(spark):
    s = _base(spark)
    skip = meters.meter_average(s, "cpu_util", "2024-01-01 23:15:00", AS_OF, null_volume="skip")
    row = skip.where("resource_id = 'a'").first()
    assert (row.avg_volume, row.value_count, row.sample_count) == (15.0, 2, 3)
    two = meters.cpu_utilization(s, AS_OF, dt.timedelta(hours=2)).where("resource_id = 'a'").first()
    assert two.cpu_utilization == 20.0


def test_lookup_unknown_target_gives_no_row(spark):
    cpu = meters.cpu_utilization(_base(spark), AS_OF)
    assert meters.lookup_resources(cpu, "d").count() == 0
    assert meters.lookup_resources(cpu, ["a", "zz"]).count() == 1


def test_reboots_and_rates_use_neighbouring_rows_across_buckets(spark):
    rows = [sample("v", "cpu", v, t, counter_type="cumulative") for v, t in [
        (100.0, "2024-01-01 23:59:00"), (200.0, "2024-01-02 00:01:00"),   # across a day bucket
        (50.0, "2024-01-03 10:00:00"),                                   # reset after a quiet day
        (80.0, "2024-01-03 10:00:30")]]
    rows.append(dict(rows[1]))  # a redelivered copy
    s = samples(spark, rows)
    reboots = meters.reboot_events(s).collect()
    assert [(r.previous_at, r.reboot_at, r.volume_before, r.volume_after) for r in reboots] == [
        (ts("2024-01-02 00:01:00"), ts("2024-01-03 10:00:00"), 200.0, 50.0)]
    rates = sorted((r.interval_end, r.rate) for r in meters.cumulative_rates(s).collect())
    assert rates == [(ts("2024-01-02 00:01:00"), 100.0 / 120.0), (ts("2024-01-03 10:00:30"), 1.0)]


def test_sliding_windows_cover_each_row_four_times(spark):
    s = samples(spark, [sample("v", "cpu_util", 8.0, "2024-01-01 10:20:00")])
    got = sorted(r.window_start for r in meters.sliding_average(s).collect())
    assert got == [ts("2024-01-01 09:30:00"), ts("2024-01-01 09:45:00"), ts("2024-01-01 10:00:00"),
                   ts("2024-01-01 10:15:00")]


def test_latest_value_breaks_ties_by_arrival_then_message(spark):
    s = samples(spark, [
        sample("v", "cpu_util", 1.0, "2024-01-01 10:00:00", recorded_at=ts("2024-01-01 10:00:01"), message_id="x1"),
        sample("v", "cpu_util", 2.0, "2024-01-01 10:00:00", recorded_at=ts("2024-01-01 10:00:05"), message_id="x0"),
        sample("v", "cpu_util", 3.0, "2024-01-01 11:00:00"),   # after as_of
    ])
    row = meters.latest_values(s, "2024-01-01 10:30:00").first()
    assert row.counter_volume == 2.0


def test_validation_marks_rows(spark):
    s = samples(spark, [sample(None, "cpu_util", 1.0, "2024-01-01 10:00:00"),
                        sample("v", "cpu_util ", 1.0, "2024-01-01 10:00:00"),
                        sample("v", "cpu_util", None, "2024-01-01 10:00:00")])
    assert sorted(str(r.problem) for r in meters.validate_samples(s).collect()) == [
        "None", "malformed_meter", "null_resource_id"]


def test_schema_check_rejects_missing_and_retyped(spark):
    s = samples(spark, [sample("v", "cpu_util", 1.0, "2024-01-01 10:00:00")])
    check_schema(s, METER_SAMPLES)
    for bad in (s.drop("message_id"), s.withColumn("counter_volume", F.col("counter_volume").cast("string"))):
        try:
            check_schema(bad, METER_SAMPLES)
        except SchemaMismatch:
            continue
        raise AssertionError("expected SchemaMismatch")


def test_meter_view_with_a_dot_in_the_meter(spark):
    from fleetlens.operators.meters import meter_view
    df = spark.createDataFrame([("v", "memory.usage"), ("v", "cpu")], "resource_id string, counter_name string")
    name = meter_view(df, "memory.usage", "2026-05-04 00:00:00", "2026-05-05 00:00:00")
    assert "memory.usage" in name and spark.sql(f"SELECT * FROM `{name}`").count() == 1


def test_anomalous_hours_do_not_depend_on_the_level(spark):
    start = dt.datetime(2026, 5, 4)
    loads = [10.0, 11.0, 9.0, 10.0] * 5 + [40.0]
    rows = lambda shift: samples(spark, [sample(vm, "cpu_util", load + shift, start + dt.timedelta(hours=i))
                                         for i, load in enumerate(loads) for vm, load in (("a", load), ("flat", 5.0))])
    low, high = (meters.anomalous_hours(meters.hourly_average(rows(shift))).collect() for shift in (0.0, 1e7))
    assert [(r.resource_id, r.hour_start) for r in low] == [("a", start + dt.timedelta(hours=20))] == [(r.resource_id, r.hour_start) for r in high]
    assert low[0].score == pytest.approx(high[0].score, rel=1e-6) and low[0].score > 3


def test_daily_usage_counts_a_reset_as_a_restart(spark):
    rnd = random.Random(4)
    rows = [sample(vm, meter, float(rnd.choice([0, 5, 100, 1000, rnd.randint(0, 10**6)])), dt.datetime(2026, 5, 4, 20) + dt.timedelta(minutes=7 * rnd.randint(0, 90)))
            for vm in ("a", "b") for meter in ("cpu", "network.incoming.bytes") for _ in range(80)]
    want = {}
    for vm, meter in {(r["resource_id"], r["counter_name"]) for r in rows}:
        own = sorted((r["timestamp"], r["counter_volume"]) for r in rows if (r["resource_id"], r["counter_name"]) == (vm, meter))
        for (_, before), (at, now) in zip(own, own[1:]):
            sums = want.setdefault((vm, at.date()), {"cpu": 0.0, "network.incoming.bytes": 0.0})
            sums[meter] += now if now < before else now - before
    found = meters.daily_usage(samples(spark, rows + rows[:30])).collect()
    assert {(r.resource_id, r.day): (r.cpu_hours, r.incoming_bytes, r.outgoing_bytes) for r in found} == {
        key: (pytest.approx(s["cpu"] / 3.6e12), pytest.approx(s["network.incoming.bytes"]), 0.0) for key, s in want.items()}

import datetime as dt

import pytest

from fleetlens.functions.text import json_text
from fleetlens.functions.timeutil import parse_time
from fleetlens.plans.meter_jobs import load_text_samples
from fleetlens.sources.tables import read_table
from fleetlens.operators.meters import filter_time_range
from tests.rows import sample, samples, ts

TIMES = {
    "2026-05-04 10:00:00": "2026-05-04 10:00:00", "2026-05-04T10:00:00.25": "2026-05-04 10:00:00.250000",
    " 2026-05-04 10:00:00Z ": "2026-05-04 10:00:00", "2026-05-04 10:00:00+02:00": "2026-05-04 08:00:00",
    "2026-05-04 00:10:00-0530": "2026-05-04 05:40:00", "2026-01-01 00:30:00+01": "2025-12-31 23:30:00",
    "2026-03-29 02:30:00": "2026-03-29 02:30:00",  # a time that some zones skip
    "2026-02-30 10:00:00": None, "2026-05-04 24:00:00": None, "2026-05-04": None, "10:00:00": None, "unknown": None, "": None, None: None,
    "2026-05-04 10:00:00+25:00": None, "2026-05-04 10:00:00+02:75": None, "2026-05-04 10:00:00 CEST": None, "2026-05-04 10:00:00\n.": None}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/Los_Angeles"])
def test_times_are_read_alike_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", parse_time("t").alias("time")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.t: r.time for r in rows} == {t: want and ts(want) for t, want in TIMES.items()}


def test_unreadable_times_are_quarantined(spark, scratch):
    rows = samples(spark, [sample(f"vm{i}", "cpu_util", float(i), "2026-05-04 10:00:00") for i in range(3)])
    texts = rows.selectExpr("* except (timestamp)", "element_at(map('vm0', '2026-05-04 12:00:00+02:00', 'vm1', 'soon'), resource_id) as timestamp")
    found = load_text_samples(texts, f"{scratch}/clean", f"{scratch}/bad")
    assert {r.resource_id: r.timestamp for r in found.collect()} == {"vm0": dt.datetime(2026, 5, 4, 10), "vm1": None, "vm2": None}
    assert [r.resource_id for r in spark.read.parquet(f"{scratch}/clean").collect()] == ["vm0"]
    assert "time_text" not in spark.read.parquet(f"{scratch}/clean").columns
    assert {(r.resource_id, r.time_text, r.problem) for r in spark.read.parquet(f"{scratch}/bad").collect()} == {
        ("vm1", "soon", "unreadable_time"), ("vm2", None, "unreadable_time")}


def test_tables_may_hold_times_as_text(spark, scratch):
    rows = samples(spark, [sample("a", "cpu_util", 1.0, "2026-05-04 10:00:00"), sample("b", "cpu_util", 1.0, "2026-05-04 10:00:01")])
    rows.selectExpr("* except (timestamp)", "cast(timestamp as string) as timestamp").write.parquet(f"{scratch}/meter_samples.parquet")
    found = filter_time_range(read_table(spark, scratch, "meter_samples"), "2026-05-04 09:00:00", "2026-05-04 10:00:00")
    assert [r.resource_id for r in found.collect()] == ["a"]


def test_texts_in_json(spark):
    documents = {'{"a": "x "}': "x ", '{"a": 5}': None, '{"a": null}': None, '["a"]': None, '{"a": "x"': None, '{"a": "x"} rest': None,
                 '{"b": "x"}': None, "a": None, None: None, '{"a": ""}': "", '{"a": {"a": "x"}}': None}
    rows = spark.createDataFrame([(d,) for d in documents], "d string").select("d", json_text("d", "a").alias("text")).collect()
    assert {r.d: r.text for r in rows} == documents

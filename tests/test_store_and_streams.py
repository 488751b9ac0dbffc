"""Meter store round trips and stream-equals-batch checks on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.operators import rules
from fleetlens.sources import meter_store
from fleetlens.streaming import meter_streams, packet_streams
from fleetlens.streaming.common import run_to_end
from tests.rows import packet, packets, sample, samples, ts


def _store_rows(spark):
    return samples(spark, [
        sample("a", "cpu_util", 1.0, "2024-01-01 23:30:00"),
        sample("a", "cpu_util", 2.0, "2024-01-02 00:10:00"),
        sample("b", "cpu_util ", 3.0, "2024-01-02 00:10:00"),
        sample("a", "memory", None, "2024-01-02 00:10:00"),
    ])


def test_store_layout_and_window_across_midnight(spark, scratch):
    store = f"{scratch}/store"
    meter_store.write_meter_store(_store_rows(spark), store)
    assert os.path.isdir(f"{store}/cpu_util/2024/01/01/23") and os.path.isdir(f"{store}/cpu_util/2024/01/02/00")
    assert os.path.isdir(f"{store}/cpu_util /2024/01/02/00")
    back = meter_store.read_meter_store(spark, store)
    assert back.count() == 4 and back.columns == _store_rows(spark).columns
    w = meter_store.read_meter_window(spark, store, "cpu_util", "2024-01-02 00:15:00", dt.timedelta(hours=1))
    assert sorted(r.counter_volume for r in w.collect()) == [1.0, 2.0]
    paths = meter_store.day_paths(spark, store, "cpu_util", ts("2023-12-31 00:00:00"), ts("2024-01-02 00:00:00"))
    assert len(paths) == 2   # the missing day is skipped


def test_rewriting_an_hour_replaces_only_that_hour(spark, scratch):
    store = f"{scratch}/store"
    meter_store.write_meter_store(_store_rows(spark), store)
    meter_store.write_meter_store(samples(spark, [sample("z", "cpu_util", 9.0, "2024-01-02 00:20:00")]), store)
    got = sorted((r.resource_id, r.counter_volume) for r in
                 meter_store.read_meter_store(spark, store).where("counter_name = 'cpu_util'").collect())
    assert got == [("a", 1.0), ("z", 9.0)]


def test_insert_new_messages_is_idempotent(spark, scratch):
    store = f"{scratch}/store"
    rows = _store_rows(spark)
    meter_store.insert_new_messages(rows, store)
    meter_store.insert_new_messages(rows.unionByName(rows), store)
    assert meter_store.read_meter_store(spark, store).count() == 4


def _write_files(df, folder, parts):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)


def test_syn_stream_equals_batch_across_restart(spark, scratch):
    t0 = ts("2024-01-02 00:00:00")
    rows = [packet(i, t0 + dt.timedelta(milliseconds=50 * i), src=f"10.0.0.{i % 2}") for i in range(1, 80)]
    rows += [dict(r) for r in rows[:10]]                     # redelivered copies
    end = packet(10**6, ts("2100-01-01 00:00:00"), src="end")  # moves the watermark past everything
    df = packets(spark, rows)
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    first = df.where("packet_id <= 40")
    _write_files(df, src, [first])
    run_to_end(packet_streams.start(spark, "syn_flood", src, out, ckpt, max_files_per_trigger=1))
    _write_files(df, src, [df.where("packet_id > 40"), packets(spark, [end])])
    run_to_end(packet_streams.start(spark, "syn_flood", src, out, ckpt, max_files_per_trigger=1))
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = sorted(tuple(r) for r in rules.syn_flood_alerts(df).collect())
    assert streamed == batch and len(batch) > 0


def test_syn_stream_goes_on_after_late_packets(spark, scratch):
    times = [f"2024-01-01 10:00:00.{i:02d}" for i in range(12)] + ["2024-01-01 14:00:00", "2024-01-01 11:00:00", "2100-01-01 00:00:00"]
    df = packets(spark, [packet(i, t) for i, t in enumerate(times)])
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_files(df, src, [df.where(part) for part in ("packet_id < 12", "packet_id = 12", "packet_id = 13", "packet_id = 14")])
    run_to_end(packet_streams.start(spark, "syn_flood", src, out, ckpt, max_files_per_trigger=1))
    assert sorted(r.packet_id for r in spark.read.parquet(out).collect()) == [10, 11]


def test_hourly_stream_equals_batch(spark, scratch):
    from fleetlens.operators.meters import hourly_average
    rows = [sample(f"v{i % 3}", "cpu_util", float(i), dt.datetime(2024, 1, 1, i % 5, i % 60)) for i in range(60)]
    rows.append(sample("end", "cpu_util", 0.0, "2100-01-01 00:00:00"))
    df = samples(spark, rows)
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _write_files(df, src, [df.where("resource_id = 'v0'"), df.where("resource_id <> 'v0'")])
    run_to_end(meter_streams.start_hourly_cpu(spark, src, out, ckpt, max_files_per_trigger=1))
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = sorted(tuple(r) for r in hourly_average(df.where("resource_id <> 'end'")).collect())
    assert [s[:2] + (round(s[2], 9), s[3]) for s in streamed] == [b[:2] + (round(b[2], 9), b[3]) for b in batch]


def test_stream_source_rejects_retyped_column(spark, scratch):
    from fleetlens.schemas import METER_SAMPLES, SchemaMismatch
    from fleetlens.streaming.common import read_stream
    bad = samples(spark, [sample("a", "cpu_util", 1.0, "2024-01-01 00:00:00")]).withColumn(
        "counter_volume", F.col("counter_volume").cast("string"))
    bad.write.parquet(f"{scratch}/in")
    try:
        read_stream(spark, f"{scratch}/in", METER_SAMPLES, "meter_samples")
    except SchemaMismatch:
        return
    raise AssertionError("expected SchemaMismatch")


def test_report_rerun_replaces_only_its_own_vms(spark, scratch):
    from fleetlens.sources import sinks
    path = f"{scratch}/report"
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "resource_id string, cpu_utilization double")
    sinks.write_cpu_report(first, path)
    sinks.write_cpu_report(spark.createDataFrame([("b", 5.0)], "resource_id string, cpu_utilization double"), path)
    got = sorted((r.resource_id, r.value) for r in sinks.read_per_key_text(spark, "resource_id", path).collect())
    assert got == [("a", "1.0"), ("b", "5.0")]


def test_read_meter_expands_templates(spark, scratch):
    store = f"{scratch}/store"
    meter_store.write_meter_store(_store_rows(spark), store)
    template = f"{store}/METER_NAME_HERE/<year>/<month>/<day>/*,{store}/METER_NAME_HERE/<year>/<month>/<day>/*"
    paths = meter_store.meter_paths(spark, template, "cpu_util", "2023-12-31 23:00:00", "2024-01-02 01:00:00")
    assert paths == [f"{store}/cpu_util/2023/12/31/*", f"{store}/cpu_util/2024/01/01/*", f"{store}/cpu_util/2024/01/02/*"]
    df = meter_store.read_meter(spark, template, "cpu_util", "2023-12-31 23:00:00", "2024-01-02 01:00:00")
    assert sorted(r.counter_volume for r in df.collect()) == [1.0, 2.0]
    assert meter_store._split_paths("a/{x,y}/*,b") == ["a/{x,y}/*", "b"]


def test_document_writer_returns_this_runs_rows(spark, scratch):
    from fleetlens.plans import graph_jobs
    from tests.conftest import data_dir
    root = f"{data_dir()}/sf0.01"
    ids = [r.resource_id for r in spark.read.parquet(f"{root}/vm_ids.parquet").select("resource_id").distinct().limit(2).collect()]
    one = spark.createDataFrame([(ids[0],)], "resource_id string")
    two = spark.createDataFrame([(ids[1],)], "resource_id string")
    graph_jobs.connection_graph_document(spark, root, targets=one, out_path=f"{scratch}/docs")
    got = graph_jobs.connection_graph_document(spark, root, targets=two, out_path=f"{scratch}/docs")
    assert [r.target_vm for r in got.collect()] == [ids[1]]
    folders = sorted(p for p in os.listdir(f"{scratch}/docs") if p.startswith("target_vm="))
    assert len(folders) == 2


def test_flood_rule_keeps_its_state_without_python(spark, scratch, capsys):
    from fleetlens.schemas import PACKETS
    from fleetlens.streaming.common import read_stream
    packet_streams.syn_flood_stream(read_stream(spark, scratch, PACKETS, "packets")).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_report_folders_are_shared_out_among_tasks(spark, scratch, monkeypatch):
    import glob
    from fleetlens.sources import sinks
    monkeypatch.setattr(sinks, "FOLDERS_PER_TASK", 5, raising=False)
    sinks.write_cpu_report(spark.range(40).selectExpr("string(id) AS resource_id", "1.0D AS cpu_utilization"), f"{scratch}/report")
    files = glob.glob(f"{scratch}/report/*/part-*")
    assert len(files) == 40 and len({os.path.basename(f).split("-")[1] for f in files}) > 4


def test_ingest_compares_ids_without_shuffling_rows(spark, scratch, monkeypatch):
    rows = samples(spark, [sample("a", "cpu_util", 1.0, f"2024-01-01 00:00:{i:02d}") for i in range(4)])
    rows = rows.withColumn("message_id", F.col("timestamp").cast("string"))
    meter_store.insert_new_messages(rows.where("second(timestamp) < 2"), f"{scratch}/store", distinct=True)
    real, plans = meter_store._insert, []
    monkeypatch.setattr(meter_store, "_insert", lambda parts, *a, **k: plans.append(parts._jdf.queryExecution().toString()) or real(parts, *a, **k))
    meter_store.insert_new_messages(rows, f"{scratch}/store", distinct=True)
    assert meter_store.read_meter_store(spark, f"{scratch}/store").count() == 4
    assert "hashpartitioning(message_id" not in plans[0]


def test_alert_log_keeps_its_state_without_python(spark, scratch, capsys):
    from fleetlens.schemas import PACKETS
    from fleetlens.streaming.common import read_stream
    signatures = spark.createDataFrame([(1, "tcp", 80, "passwd", False, "drop")], "sid int, protocol string, dst_port int, content string, nocase boolean, action string")
    packet_streams.alert_log_stream(read_stream(spark, scratch, PACKETS, "packets"), signatures).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_content_rules_remember_only_alerts(spark, scratch):
    signatures = spark.createDataFrame([(1, "tcp", 80, "passwd", False, "drop")], "sid int, protocol string, dst_port int, content string, nocase boolean, action string")
    # Made-up packets: two deliveries of one with a signature, many others, and a last one without payload.
    rows = [packet(i, f"2024-01-01 00:00:{i:02d}", payload="GET /passwd" if i == 7 else "GET /") for i in [7, *range(40)]]
    packets(spark, [*rows, packet(50, "2024-01-01 05:00:00")]).write.parquet(f"{scratch}/in")
    query = packet_streams.start(spark, "content", f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", content_rules=signatures)
    query.awaitTermination()
    assert [r.packet_id for r in spark.read.parquet(f"{scratch}/out").collect()] == [7]
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 1
    assert max(p["eventTime"].get("watermark", "") for p in query.recentProgress) == "2024-01-01T04:00:00.000Z"

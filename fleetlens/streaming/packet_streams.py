"""Continuous jobs over the packet log: rule alerts, security-group audit and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import rules
from fleetlens.schemas import PACKETS
from fleetlens.streaming.common import event_time, read_stream, start_file_sink


def syn_flood_stream(packets: DataFrame, count: int = 10, seconds: float = 2.0,
                     sid: int = rules.SYN_FLOOD_SID, action: str = rules.SYN_FLOOD_ACTION,
                     lateness: str = "1 hour", bucket_seconds: int = 60) -> DataFrame:
    """The SYN flood rule on a stream, with state per (source, time bucket).

    As in the batch rule, each bucket also receives the last ``seconds`` of
    the previous bucket as context, so a bucket can be decided on its own
    once the watermark passes its end; a flooding source is spread over
    many small groups. Packets of decided buckets are dropped by Spark,
    copies within a group are ignored, and a decided group's state is removed.
    """
    bucket_us = int(bucket_seconds * 1_000_000)
    window_us = int(seconds * 1_000_000)
    t = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    syn = rules.syn_packets(packets).select("packet_id", "ts", "src_ip")
    rows = rules.with_context_buckets(syn, t, bucket_us, window_us)
    # Context counts as the start of its bucket, up to ``seconds`` after the packet, which the watermark allows for.
    event = F.when(F.col("_ctx"), F.timestamp_micros(F.col("_b") * bucket_us)).otherwise(event_time("ts"))
    groups = (rows.withColumn("_event", event).withWatermark("_event", f"{lateness} {window_us} microseconds")
              .groupBy("src_ip", F.window("_event", f"{bucket_us} microseconds"))
              .agg(F.collect_set(F.struct("ts", "packet_id", "_ctx")).alias("syns")))
    ordered = groups.where(F.size("syns") > count).select("src_ip", F.sort_array("syns").alias("syns"))
    since = lambda x, i: F.timestamp_diff("MICROSECOND", F.get(F.col("syns"), i - count)["ts"], x["ts"])
    flagged = F.filter("syns", lambda x, i: ~x["_ctx"] & (i >= count) & (since(x, i) < window_us))
    return ordered.select("src_ip", F.inline(flagged)).select(
        "packet_id", "ts", "src_ip", F.lit(sid).cast("int").alias("sid"), F.lit(action).alias("action"))


def _dedup(packets: DataFrame, lateness: str) -> DataFrame:
    return (packets.withColumn("_event", event_time("ts")).withWatermark("_event", lateness)
            .dropDuplicatesWithinWatermark(["packet_id"]))


def content_alerts_stream(packets: DataFrame, content_rules: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Payload signature alerts on a stream; redeliveries within the allowance raise nothing new.

    Copies are removed from the alerts, so that only packets with an alert are shuffled and remembered.
    """
    timed = packets.withColumn("_event", event_time("ts")).withWatermark("_event", lateness)
    # Tied to the event time, so that packets without a payload are filtered out only after they have moved the watermark.
    timed = timed.withColumn("payload", F.when(F.col("_event").isNotNull(), F.col("payload")))
    alerts = rules.content_alerts(timed, content_rules, keep=("_event",), dedup=False)
    return alerts.dropDuplicatesWithinWatermark(["packet_id", "sid"]).drop("_event")


def audit_stream(packets: DataFrame, host_groups: DataFrame, group_rules: DataFrame,
                 lateness: str = "1 hour") -> DataFrame:
    """Security-group status of each packet on a stream, once per packet_id."""
    return rules.audit_rows(_dedup(packets, lateness), host_groups, group_rules)


def alert_log_stream(packets: DataFrame, content_rules: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """SYN flood and content alerts of one packet stream as one alert stream."""
    return syn_flood_stream(packets, lateness=lateness).unionByName(
        content_alerts_stream(packets, content_rules, lateness).select(*rules.ALERT_COLUMNS))


def packet_ingest_stream(packets: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Packets with redeliveries dropped, plus the capture date to partition the table by."""
    return _dedup(packets, lateness).drop("_event").withColumn("capture_date", F.to_date("ts"))


def start(spark: SparkSession, job: str, source: str, out_path: str, checkpoint: str,
          content_rules: DataFrame | None = None, host_groups: DataFrame | None = None,
          group_rules: DataFrame | None = None, trigger: dict | None = None,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start one packet job ('syn_flood', 'content', 'audit', 'alert_log' or 'ingest') into a Parquet table."""
    packets = read_stream(spark, source, PACKETS, "packets", max_files_per_trigger)
    if job == "syn_flood":
        out, parts = syn_flood_stream(packets), None
    elif job == "content":
        out, parts = content_alerts_stream(packets, content_rules), None
    elif job == "audit":
        out, parts = audit_stream(packets, host_groups, group_rules), None
    elif job == "alert_log":
        out, parts = alert_log_stream(packets, content_rules), None
    elif job == "ingest":
        out, parts = packet_ingest_stream(packets), ["capture_date"]
    else:
        raise ValueError(job)
    return start_file_sink(out, out_path, checkpoint, trigger, partition_by=parts)

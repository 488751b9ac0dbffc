"""Continuous jobs over flow samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import FLOW_SAMPLES
from fleetlens.streaming.common import event_time, read_stream, start_file_sink, wall_clock


def pair_bandwidth_stream(flows: DataFrame, lateness: str = "15 minutes", every: str = "5 minutes") -> DataFrame:
    """Mean bandwidth per lower-cased address pair and window, emitted once the window is final."""
    rows = flows.withColumn("_event", event_time("timestamp")).withWatermark("_event", lateness)
    agg = rows.groupBy(F.lower("src_mac").alias("src_mac"), F.lower("dst_mac").alias("dst_mac"),
                       F.window("_event", every).alias("w")).agg(
        F.sum(F.coalesce("bandwidth", F.lit(0.0))).alias("_sum"), F.count(F.lit(1)).alias("sample_count"))
    return agg.select("src_mac", "dst_mac", wall_clock(F.col("w.start")).alias("window_start"),
                      (F.col("_sum") / F.col("sample_count")).alias("bandwidth"), "sample_count")


def start_pair_bandwidth(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                         lateness: str = "15 minutes", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    flows = read_stream(spark, source, FLOW_SAMPLES, "flow_samples", max_files_per_trigger)
    return start_file_sink(pair_bandwidth_stream(flows, lateness), out_path, checkpoint, trigger)

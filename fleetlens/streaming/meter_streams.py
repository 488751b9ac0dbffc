"""Continuous jobs over metering samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.meters import CPU_METER, filter_meter
from fleetlens.schemas import METER_SAMPLES
from fleetlens.sources import meter_store
from fleetlens.streaming.common import event_time, read_stream, start_file_sink, wall_clock


def hourly_cpu_stream(samples: DataFrame, lateness: str = "7 hours") -> DataFrame:
    """Hourly mean cpu_util per VM, emitted once when the watermark passes the hour's end."""
    rows = (filter_meter(samples, CPU_METER).where(F.col("resource_id").isNotNull())
            .withColumn("_event", event_time("timestamp")).withWatermark("_event", lateness))
    agg = rows.groupBy("resource_id", F.window("_event", "1 hour").alias("w")).agg(
        F.sum(F.coalesce("counter_volume", F.lit(0.0))).alias("_sum"), F.count(F.lit(1)).alias("sample_count"))
    return agg.select("resource_id", wall_clock(F.col("w.start")).alias("hour_start"),
                      (F.col("_sum") / F.col("sample_count")).alias("cpu_utilization"), "sample_count")


def start_hourly_cpu(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     lateness: str = "7 hours", trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    samples = read_stream(spark, source, METER_SAMPLES, "meter_samples", max_files_per_trigger)
    return start_file_sink(hourly_cpu_stream(samples, lateness), out_path, checkpoint, trigger)


def start_meter_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                       lateness: str = "1 hour", trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load arriving sample files into the meter store, each message_id stored once.

    Redeliveries within the lateness allowance (arrival time recorded_at) are
    dropped by the stream; every micro-batch is then inserted only where its
    message_id is not yet in the hour folders it touches, which also makes a
    replayed batch after a restart a no-op.
    """
    samples = read_stream(spark, source, METER_SAMPLES, "meter_samples", max_files_per_trigger)
    deduped = (samples.withColumn("_arrival", event_time("recorded_at")).withWatermark("_arrival", lateness)
               .dropDuplicatesWithinWatermark(["message_id"]).drop("_arrival"))

    def insert_new(batch: DataFrame, batch_id: int) -> None:
        meter_store.insert_new_messages(batch, store, distinct=True)

    w = deduped.writeStream.foreachBatch(insert_new).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()

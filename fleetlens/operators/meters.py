"""Metering-sample operators: filters, averages, rollups, rates and data-quality checks.

Averages follow the metering convention of the original CPU job: a NULL
reading counts as 0.0 and every row counts, redelivered copies included
(``null_volume='zero'``); ``'skip'`` gives the SQL mean instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import (TimeLike, floor_to, in_closed_range, ntz_literal, parse_time, seconds_between,
                                        trailing_bounds)
from fleetlens.operators.common import top_k, with_previous

CPU_METER = "cpu_util"
CPU_TIME_METER = "cpu"
HOUR = dt.timedelta(hours=1)


def filter_meter(samples: DataFrame, meter: str) -> DataFrame:
    """Rows of one meter, compared exactly (case and blanks count)."""
    return samples.where(F.col("counter_name") == F.lit(meter))


def filter_time_range(samples: DataFrame, start: TimeLike, end: TimeLike, column: str = "timestamp") -> DataFrame:
    """Rows with start <= time <= end; both bounds inclusive, pushed to the Parquet scan."""
    return samples.where(in_closed_range(column, start, end))


def trailing_window(samples: DataFrame, as_of: TimeLike | None = None, duration: dt.timedelta = HOUR, column: str = "timestamp") -> DataFrame:
    """Rows in [as_of - duration, as_of]; without ``as_of``, those up to now."""
    start, end = trailing_bounds(as_of, duration)
    return filter_time_range(samples, start, end, column)


def meter_readings(samples: DataFrame, meter: str, start: TimeLike, end: TimeLike) -> DataFrame:
    """(resource_id, counter_volume) of one meter in a closed range; NULL ids left out, repeats kept."""
    rows = filter_time_range(filter_meter(samples, meter), start, end).where(F.col("resource_id").isNotNull())
    return rows.select(F.col("resource_id").cast("string"), F.col("counter_volume").cast("double"))


def avg_per_resource(readings: DataFrame, null_volume: str = "zero") -> DataFrame:
    """Mean volume per resource from partial (sum, count) pairs.

    ``null_volume='zero'``: (resource_id, avg_volume, sample_count);
    ``'skip'``: (resource_id, avg_volume, value_count, sample_count).
    """
    vol = F.col("counter_volume")
    if null_volume == "zero":
        return readings.groupBy("resource_id").agg(
            F.avg(F.coalesce(vol, F.lit(0.0))).alias("avg_volume"),
            F.count(F.lit(1)).alias("sample_count"))
    if null_volume == "skip":
        return readings.groupBy("resource_id").agg(
            F.avg(vol).alias("avg_volume"), F.count(vol).alias("value_count"),
            F.count(F.lit(1)).alias("sample_count"))
    raise ValueError("null_volume must be 'zero' or 'skip'")


def meter_average(samples: DataFrame, meter: str, start: TimeLike, end: TimeLike,
                  null_volume: str = "zero") -> DataFrame:
    """Mean of one meter for every resource over a closed range."""
    return avg_per_resource(meter_readings(samples, meter, start, end), null_volume)


def cpu_utilization(samples: DataFrame, as_of: TimeLike | None = None, duration: dt.timedelta = HOUR,
                    meter: str = CPU_METER) -> DataFrame:
    """(resource_id, cpu_utilization, sample_count): mean cpu_util over [as_of - duration, as_of]."""
    start, end = trailing_bounds(as_of, duration)
    return (meter_average(samples, meter, start, end)
            .withColumnRenamed("avg_volume", "cpu_utilization"))


def lookup_resources(averages: DataFrame, targets: DataFrame | str | list[str]) -> DataFrame:
    """Keep the rows of the requested resources: one id, a list, or a DataFrame with resource_id."""
    if isinstance(targets, str):
        return averages.where(F.col("resource_id") == targets)
    if isinstance(targets, list):
        return averages.where(F.col("resource_id").isin(targets))
    wanted = targets.select("resource_id").distinct()
    return averages.join(wanted, "resource_id", "left_semi")


def top_busy(samples: DataFrame, as_of: TimeLike, k: int = 10) -> DataFrame:
    """The k resources with the highest last-hour cpu_util, ties by resource_id."""
    cpu = cpu_utilization(samples, as_of).select("resource_id", "cpu_utilization")
    ranked = top_k(cpu, [F.col("cpu_utilization").desc(), F.col("resource_id").asc()], k)
    return ranked.select("rank", "resource_id", "cpu_utilization")


def hourly_average(samples: DataFrame, meter: str = CPU_METER, every: str = "1 hour") -> DataFrame:
    """(resource_id, hour_start, cpu_utilization, sample_count) per clock hour over the whole table."""
    rows = filter_meter(samples, meter).where(F.col("resource_id").isNotNull())
    return (rows.groupBy("resource_id", floor_to("timestamp", every).alias("hour_start"))
            .agg(F.avg(F.coalesce("counter_volume", F.lit(0.0))).alias("cpu_utilization"),
                 F.count(F.lit(1)).alias("sample_count")))


def sliding_average(samples: DataFrame, meter: str = CPU_METER, length: str = "1 hour",
                    slide: str = "15 minutes") -> DataFrame:
    """Mean per resource over windows of ``length`` starting every ``slide``."""
    rows = filter_meter(samples, meter).where(F.col("resource_id").isNotNull())
    w = F.window("timestamp", length, slide)
    return (rows.groupBy("resource_id", w.alias("w"))
            .agg(F.avg(F.coalesce("counter_volume", F.lit(0.0))).alias("cpu_utilization"),
                 F.count(F.lit(1)).alias("sample_count"))
            .select("resource_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "cpu_utilization", "sample_count"))


def daily_summary(samples: DataFrame) -> DataFrame:
    """Per resource, meter and calendar day: count, NULL count, min, max and mean of the readings."""
    vol = F.col("counter_volume")
    return (samples.where(F.col("resource_id").isNotNull())
            .groupBy("resource_id", "counter_name", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("sample_count"),
                 F.count_if(vol.isNull()).alias("null_count"),
                 F.min(vol).alias("min_volume"), F.max(vol).alias("max_volume"),
                 F.avg(vol).alias("avg_volume")))


def latest_values(samples: DataFrame, as_of: TimeLike) -> DataFrame:
    """The most recent reading of every meter of every resource at as_of.

    Latest by timestamp, then recorded_at, then message_id; a single partial
    aggregation of ``max(struct)``, so hot resources are combined map-side.
    """
    rows = samples.where(F.col("resource_id").isNotNull() & (F.col("timestamp") <= ntz_literal(as_of)))
    picked = rows.groupBy("resource_id", "counter_name").agg(
        F.max(F.struct("timestamp", "recorded_at", "message_id", "counter_volume")).alias("r"))
    return picked.select("resource_id", "counter_name", F.col("r.timestamp").alias("timestamp"),
                         F.col("r.counter_volume").alias("counter_volume"))


def late_samples(samples: DataFrame, threshold: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per meter and sample hour: late rows (stored more than ``threshold`` after sampling), all rows, worst delay."""
    delay = seconds_between(F.col("timestamp"), F.col("recorded_at"))
    limit = threshold.total_seconds()
    return (samples.groupBy("counter_name", floor_to("timestamp", "1 hour").alias("hour_start"))
            .agg(F.count_if(delay > limit).alias("late_count"), F.count(F.lit(1)).alias("total_count"),
                 F.max(delay).alias("max_delay_seconds"))
            .where(F.col("late_count") > 0))


def meter_view(samples: DataFrame, meter: str, start: str, end: str) -> str:
    """Register one meter's rows as a session view named 'VmTable_<meter>_<start>_to_<end>'
    (time characters turned into '_'); the view is not filtered by time. Returns the name,
    which SQL needs in backquotes when the meter has a dot in it."""
    from fleetlens.functions.timeutil import view_name
    name = view_name(meter, start, end)
    filter_meter(samples, meter).createOrReplaceTempView(f"`{name}`")
    return name


def dedup_samples(samples: DataFrame) -> DataFrame:
    """One row per message_id; copies of a message are equal in every column."""
    return samples.dropDuplicates(["message_id"])


def validate_samples(samples: DataFrame) -> DataFrame:
    """Add ``problem``: 'null_resource_id', else 'malformed_meter' (name not already trimmed lower case), else NULL."""
    name = F.col("counter_name")
    problem = (F.when(F.col("resource_id").isNull(), F.lit("null_resource_id"))
               .when(name != F.lower(F.trim(name)), F.lit("malformed_meter")))
    return samples.withColumn("problem", problem)


# Time bucket of the per-key ordering: one task handles one key's samples of one bucket.
ORDER_BUCKET = "15 minutes"


def _ordered_pairs(rows: DataFrame, keys: list[str], bucket: str = ORDER_BUCKET) -> DataFrame:
    """Each row with its predecessor in (timestamp, message_id) order per key."""
    return with_previous(rows, keys, ["timestamp", "message_id"], ["counter_volume"], floor_to("timestamp", bucket))


def cumulative_rates(samples: DataFrame) -> DataFrame:
    """Per-interval rates of running-total meters, skipping counter resets and equal timestamps."""
    rows = (samples.where((F.col("counter_type") == "cumulative") & F.col("resource_id").isNotNull()
                          & F.col("counter_volume").isNotNull())
            .select("resource_id", "counter_name", "timestamp", "message_id", "counter_volume")
            .dropDuplicates(["message_id"]))
    pairs = _ordered_pairs(rows, ["resource_id", "counter_name"])
    keep = (F.col("prev_timestamp").isNotNull() & (F.col("prev_timestamp") != F.col("timestamp"))
            & (F.col("counter_volume") >= F.col("prev_counter_volume")))
    secs = seconds_between(F.col("prev_timestamp"), F.col("timestamp"))
    return pairs.where(keep).select(
        "resource_id", "counter_name", F.col("prev_timestamp").alias("interval_start"),
        F.col("timestamp").alias("interval_end"),
        ((F.col("counter_volume") - F.col("prev_counter_volume")) / secs).alias("rate"))


NANOSECONDS_PER_HOUR = 3.6e12
NETWORK_IN, NETWORK_OUT = "network.incoming.bytes", "network.outgoing.bytes"


def network_rates_hourly(samples: DataFrame) -> DataFrame:
    """Per VM and hour of interval end: time-weighted inbound and outbound byte rates.

    Built on ``cumulative_rates`` of the two network counters (resets and
    equal timestamps skipped): bytes added over the hour's intervals divided
    by their seconds, per direction; NULL for a direction with no interval.
    """
    net = samples.where(F.col("counter_name").isin(NETWORK_IN, NETWORK_OUT))
    r = cumulative_rates(net)
    secs = seconds_between(F.col("interval_start"), F.col("interval_end"))
    r = r.select("resource_id", "counter_name", floor_to("interval_end", "1 hour").alias("hour_start"),
                 (F.col("rate") * secs).alias("_bytes"), secs.alias("_secs"))

    def direction(name: str):
        is_dir = F.col("counter_name") == name
        return F.sum(F.when(is_dir, F.col("_bytes"))) / F.sum(F.when(is_dir, F.col("_secs")))

    return (r.groupBy("resource_id", "hour_start")
            .agg(direction(NETWORK_IN).alias("incoming_bytes_per_sec"),
                 direction(NETWORK_OUT).alias("outgoing_bytes_per_sec"),
                 F.count(F.lit(1)).alias("interval_count")))


def reboot_events(samples: DataFrame, meter: str = CPU_TIME_METER) -> DataFrame:
    """VM restarts: a drop of the running CPU-time counter between neighbouring samples."""
    rows = (filter_meter(samples, meter)
            .where(F.col("resource_id").isNotNull() & F.col("counter_volume").isNotNull())
            .select("resource_id", "timestamp", "message_id", "counter_volume")
            .dropDuplicates(["message_id"]))
    pairs = _ordered_pairs(rows, ["resource_id"])
    drop = (F.col("prev_timestamp").isNotNull() & (F.col("prev_timestamp") != F.col("timestamp"))
            & (F.col("counter_volume") < F.col("prev_counter_volume")))
    return pairs.where(drop).select(
        "resource_id", F.col("timestamp").alias("reboot_at"), F.col("prev_timestamp").alias("previous_at"),
        F.col("prev_counter_volume").alias("volume_before"), F.col("counter_volume").alias("volume_after"))


def normalize_times(samples: DataFrame, column: str = "timestamp") -> DataFrame:
    """Read times that came as text: adds ``time_text``, and ``problem`` where the text is no time."""
    read = samples.withColumns({"time_text": F.col(column), column: parse_time(column)})
    return read.withColumn("problem", F.when(F.col(column).isNull(), "unreadable_time"))


def anomalous_hours(hourly: DataFrame, limit: float = 3.0, rounding: float = 1e-9) -> DataFrame:
    """(resource_id, hour_start, cpu_utilization, usual_cpu, score): hours more than ``limit`` deviations from a VM's mean.

    ``hourly`` is the result of ``hourly_average``. The deviation is summed up
    from differences to the mean, not from squares of the readings, so it is as
    exact for high loads as for low ones. Differences of less than ``rounding``
    times the mean don't count.
    """
    own = Window.partitionBy("resource_id")
    cpu, usual = F.col("cpu_utilization"), F.col("usual_cpu")
    rows = hourly.withColumns({"usual_cpu": F.avg(cpu).over(own), "deviation": F.stddev_pop(cpu).over(own)})
    far = (F.abs(cpu - usual) > limit * F.col("deviation")) & (F.abs(cpu - usual) > rounding * F.abs(usual))
    return rows.where(far).select("resource_id", "hour_start", "cpu_utilization", "usual_cpu",
                                  ((cpu - usual) / F.col("deviation")).alias("score"))


def daily_usage(samples: DataFrame) -> DataFrame:
    """(resource_id, day, cpu_hours, incoming_bytes, outgoing_bytes): what the running totals of a VM add on each day.

    A total that falls has restarted at zero, so all of it is new. The first
    reading of a total adds nothing. Days without any further reading have no row.
    """
    rows = (samples.where(F.col("counter_name").isin(CPU_TIME_METER, NETWORK_IN, NETWORK_OUT) & F.col("resource_id").isNotNull() & F.col("counter_volume").isNotNull())
            .select("resource_id", "counter_name", "timestamp", "counter_volume", "message_id").dropDuplicates(["message_id"]).drop("message_id"))
    pairs = with_previous(rows, ["resource_id", "counter_name"], ["timestamp", "counter_volume"], [], floor_to("timestamp", ORDER_BUCKET))
    now, before = F.col("counter_volume"), F.col("prev_counter_volume")
    added = pairs.where(before.isNotNull()).withColumn("added", F.when(now < before, now).otherwise(now - before))
    total = lambda meter: F.coalesce(F.sum(F.when(F.col("counter_name") == meter, F.col("added"))), F.lit(0.0))
    return added.groupBy("resource_id", F.to_date("timestamp").alias("day")).agg(
        (total(CPU_TIME_METER) / NANOSECONDS_PER_HOUR).alias("cpu_hours"), total(NETWORK_IN).alias("incoming_bytes"),
        total(NETWORK_OUT).alias("outgoing_bytes"))


def percentiles(samples: DataFrame, meter: str = CPU_METER, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per resource; rank error at most n / accuracy."""
    rows = filter_meter(samples, meter).where(F.col("resource_id").isNotNull() & F.col("counter_volume").isNotNull())
    q = F.percentile_approx("counter_volume", [0.5, 0.95], accuracy)
    return (rows.groupBy("resource_id").agg(q.alias("q"), F.count(F.lit(1)).alias("sample_count"))
            .select("resource_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "sample_count"))

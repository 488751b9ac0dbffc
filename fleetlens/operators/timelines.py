"""Operators that turn samples into periods: what held from one sample of a VM to its next.

Rows of one VM are ordered in time buckets, so a VM with a large share of all
samples is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import is_json_object, json_text
from fleetlens.functions.timeutil import clock_hour, floor_to, ntz_literal, seconds_between
from fleetlens.operators.common import with_previous
from fleetlens.operators.meters import CPU_METER, HOUR, NETWORK_IN, NETWORK_OUT, cumulative_rates

CONFIGURATION = {"hostname": "instance_host", "flavor": "flavor", "state": "state"}
# Rows of one key are ordered within stretches of this length.
ORDER_SECONDS = 900
EPOCH = "1970-01-01 00:00:00"


def newest_copy(samples: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One row per resource_id and timestamp with ``values`` of the sample stored last (then by message_id)."""
    picked = samples.groupBy("resource_id", "timestamp").agg(
        F.max(F.struct("recorded_at", "message_id", *[c.alias(name) for name, c in values.items()])).alias("_last"))
    return picked.select("resource_id", "timestamp", *[F.col("_last").getField(name).alias(name) for name in values])


def with_next_time(rows: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Add ``name``: the next later value of the time ``column`` within the key, NULL on its last row."""
    back = F.timestamp_diff("MICROSECOND", F.col(column), ntz_literal(EPOCH))
    found = with_previous(rows.withColumn("_back", back), keys, ["_back"], [column],
                          F.floor(F.col("_back") / (ORDER_SECONDS * 1_000_000)))
    return found.select(*rows.columns, F.col(f"prev_{column}").alias(name))


def configuration_periods(samples: DataFrame) -> DataFrame:
    """(resource_id, hostname, flavor, state, valid_from, valid_to): when each VM had which configuration.

    The three texts come from the samples' metadata; one that is missing there,
    or no text, is NULL. Samples without a JSON object say nothing. A period
    lasts until the next one of the VM begins, the last has no end, and a
    configuration that returns begins a new period.
    """
    told = samples.where(F.col("resource_id").isNotNull() & is_json_object("resource_metadata"))
    rows = newest_copy(told, {name: json_text("resource_metadata", key) for name, key in CONFIGURATION.items()})
    rows = with_previous(rows, ["resource_id"], ["timestamp"], list(CONFIGURATION), floor_to("timestamp", f"{ORDER_SECONDS} seconds"))
    same = F.col("prev_timestamp").isNotNull()
    for name in CONFIGURATION:
        same &= F.col(name).eqNullSafe(F.col(f"prev_{name}"))
    starts = rows.where(~same).select("resource_id", *CONFIGURATION, F.col("timestamp").alias("valid_from"))
    return with_next_time(starts, ["resource_id"], "valid_from", "valid_to")


def host_peaks(samples: DataFrame, vm_info: DataFrame, meter: str = CPU_METER, valid: dt.timedelta = HOUR) -> DataFrame:
    """(hostname, peak_cpu, peak_at, vm_count): when the VMs of each host together had the highest load.

    A reading holds until the VM's next one, and no longer than ``valid``. Each
    is split at clock hours, so the running sums of a host start anew every
    hour and no task holds more than one hour of a host. Loads count at the
    times of readings, and the first of equal ones (up to rounding) is the peak.
    ``vm_count`` is the number of VMs whose readings hold then. ``vm_info`` has one row per VM.
    """
    hosts = vm_info.where(F.col("hostname").isNotNull()).select("resource_id", F.lower(F.trim("hostname")).alias("hostname"))
    read = samples.where((F.col("counter_name") == meter) & F.col("resource_id").isNotNull() & F.col("counter_volume").isNotNull())
    rows = with_next_time(newest_copy(read, {"load": F.col("counter_volume")}), ["resource_id"], "timestamp", "next")
    # A reading still holds when it is exactly ``valid`` old.
    until = F.least("next", F.col("timestamp") + F.lit(valid + dt.timedelta(microseconds=1)))
    held = rows.withColumn("until", until).join(hosts, "resource_id")
    hour = F.expr("INTERVAL 1 HOUR")
    first, last = clock_hour("timestamp"), clock_hour(F.col("until") - F.expr("INTERVAL 1 MICROSECOND"))
    split = held.withColumn("hour", F.explode(F.sequence(first, last, hour)))
    starts = F.struct(F.greatest("timestamp", "hour").alias("at"), F.col("load").alias("change"), F.lit(1).alias("vms"),
                      (F.col("timestamp") >= F.col("hour")).alias("is_reading"))
    ends = F.struct(F.col("until").alias("at"), (-F.col("load")).alias("change"), F.lit(-1).alias("vms"), F.lit(False).alias("is_reading"))
    changes = (split.select("hostname", "hour", F.inline(F.array(starts, ends))).where(F.col("at") < F.col("hour") + hour)
               .groupBy("hostname", "hour", "at").agg(F.sum("change").alias("change"), F.sum("vms").alias("vms"),
                                                      F.max("is_reading").alias("is_reading")))
    so_far = Window.partitionBy("hostname", "hour").orderBy("at")
    loads = changes.select("hostname", "hour", "at", "is_reading", F.sum("change").over(so_far).alias("load"),
                           F.sum("vms").over(so_far).alias("vm_count")).where("is_reading")
    near = lambda peak: F.col("load") >= F.col(peak) - F.abs(peak) * 1e-9
    # A host's peak is also that of its hour, so only those rows leave the hour's task.
    loads = loads.withColumn("hour_peak", F.max("load").over(Window.partitionBy("hostname", "hour"))).where(near("hour_peak"))
    peaks = loads.groupBy("hostname").agg(F.max("load").alias("peak_cpu"))
    return (loads.join(peaks, "hostname").where(near("peak_cpu")).groupBy("hostname", "peak_cpu")
            .agg(F.min(F.struct("at", "vm_count")).alias("_first"))
            .select("hostname", "peak_cpu", F.col("_first.at").alias("peak_at"), F.col("_first.vm_count").cast("long").alias("vm_count")))


def metered_against_measured(samples: DataFrame, hourly_edges: DataFrame, vm_ids: DataFrame) -> DataFrame:
    """(resource_id, hour_start, direction, metered_rate, measured_rate): network rates by the VMs' counters and by the switches.

    A counter's rate is weighted by the time that its interval shares with the
    hour; time without an interval is left out. A rate that only one side has
    leaves the other NULL. ``vm_ids`` has one row per VM.
    """
    directions = {NETWORK_IN: "incoming", NETWORK_OUT: "outgoing"}
    rates = cumulative_rates(samples.where(F.col("counter_name").isin(*directions)))
    hour = F.expr("INTERVAL 1 HOUR")
    split = rates.withColumn("hour_start", F.explode(F.sequence(clock_hour("interval_start"), clock_hour("interval_end"), hour)))
    shared = seconds_between(F.greatest("interval_start", "hour_start"), F.least(F.col("interval_end"), F.col("hour_start") + hour))
    direction = F.when(F.col("counter_name") == NETWORK_IN, directions[NETWORK_IN]).otherwise(directions[NETWORK_OUT])
    metered = (split.select("resource_id", "hour_start", direction.alias("direction"), "rate", shared.alias("shared")).where("shared > 0")
               .groupBy("resource_id", "hour_start", "direction").agg((F.sum(F.col("rate") * F.col("shared")) / F.sum("shared")).alias("metered_rate")))
    ends = hourly_edges.select("hour_start", "bandwidth", F.inline(F.array(
        F.struct(F.col("dst").alias("id"), F.lit("incoming").alias("direction")),
        F.struct(F.col("src").alias("id"), F.lit("outgoing").alias("direction")))))
    measured = (ends.groupBy("id", "hour_start", "direction").agg(F.sum("bandwidth").alias("measured_rate"))
                .join(vm_ids, "id").select("resource_id", "hour_start", "direction", "measured_rate"))
    return metered.join(measured, ["resource_id", "hour_start", "direction"], "full_outer")

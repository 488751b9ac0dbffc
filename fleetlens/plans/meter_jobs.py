"""Jobs over metering samples."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import TimeLike
from fleetlens.operators import meters, timelines
from fleetlens.operators.forecast import hourly_forecast
from fleetlens.operators.inventory import vm_ids_dedup, vm_info_dedup
from fleetlens.operators.profiles import k_means, typical_load
from fleetlens.plans.defaults import AS_OF, HOUR_END, HOUR_START, ONE_HOUR, RANGE_END, RANGE_START, TOP_K
from fleetlens.session import checkpoint, work_path
from fleetlens.sources import meter_store, sinks
from fleetlens.sources.tables import read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_samples")


def meter_readings(spark: SparkSession, root: str, meter: str = "cpu_util", start: TimeLike = HOUR_START,
                   end: TimeLike = HOUR_END) -> DataFrame:
    """(resource_id, counter_volume) pairs of one meter in a closed range."""
    return meters.meter_readings(_samples(spark, root), meter, start, end)


def meter_average(spark: SparkSession, root: str, meter: str = "memory.usage", start: TimeLike = RANGE_START,
                  end: TimeLike = RANGE_END) -> DataFrame:
    """Mean of one meter per resource over a closed range, NULL readings counted as 0.0."""
    return meters.meter_average(_samples(spark, root), meter, start, end)


def meter_average_skip_nulls(spark: SparkSession, root: str, meter: str = "cpu_util",
                             start: TimeLike = HOUR_START, end: TimeLike = HOUR_END) -> DataFrame:
    """Mean of one meter per resource over a closed range, NULL readings left out."""
    return meters.meter_average(_samples(spark, root), meter, start, end, null_volume="skip")


def cpu_hourly_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean cpu_util per VM and clock hour over the whole table."""
    return meters.hourly_average(_samples(spark, root))


def cpu_sliding_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean cpu_util per VM over one-hour windows starting every 15 minutes."""
    return meters.sliding_average(_samples(spark, root))


def top_busy_vms(spark: SparkSession, root: str, as_of: TimeLike = AS_OF, k: int = TOP_K) -> DataFrame:
    """The k VMs with the highest last-hour cpu_util."""
    return meters.top_busy(_samples(spark, root), as_of, k)


def meter_sql_view(spark: SparkSession, root: str, meter: str = "cpu_util", start: str = HOUR_START,
                   end: str = HOUR_END) -> DataFrame:
    """Register one meter's rows as a SQL view named after the meter and range (the view is not time-filtered)."""
    name = meters.meter_view(_samples(spark, root), meter, start, end)
    return spark.sql(f"SELECT * FROM `{name}`")


def meter_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, NULL count, min, max and mean per resource and meter."""
    return meters.daily_summary(_samples(spark, root))


def vm_reboot_events(spark: SparkSession, root: str) -> DataFrame:
    """VM restarts found as drops of the running CPU-time counter."""
    return meters.reboot_events(_samples(spark, root))


def cpu_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of cpu_util per VM."""
    return meters.percentiles(_samples(spark, root))


def cpu_usage_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-hour cpu_util forecast per VM from its hourly means."""
    return hourly_forecast(meters.hourly_average(_samples(spark, root)))


def vm_cpu_enriched(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Last-hour cpu_util per VM with project, user and host from the inventory."""
    cpu = meters.cpu_utilization(_samples(spark, root), as_of).select("resource_id", "cpu_utilization")
    return cpu.join(vm_info_dedup(read_table(spark, root, "vm_info")), "resource_id", "inner")


def project_cpu_rollup(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """VM counts and mean VM utilisation per (project, user), per project and overall."""
    enriched = vm_cpu_enriched(spark, root, as_of)
    g = enriched.rollup("project", "user_name").agg(
        F.count(F.lit(1)).alias("vm_count"), F.avg("cpu_utilization").alias("mean_cpu"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "user").when(F.col("_gid") == 1, "project").otherwise("total")
    return g.select(level.alias("level"), "project", "user_name", "vm_count", "mean_cpu")


def host_cpu_load(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Per hypervisor host: VMs reporting CPU in the last hour, their summed and highest mean."""
    return (vm_cpu_enriched(spark, root, as_of).groupBy("hostname")
            .agg(F.count(F.lit(1)).alias("vm_count"), F.sum("cpu_utilization").alias("total_cpu"),
                 F.max("cpu_utilization").alias("max_cpu")))


def silent_vms(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Known VMs without a cpu_util sample in the hour before as_of."""
    rows = meters.trailing_window(meters.filter_meter(_samples(spark, root), meters.CPU_METER), as_of, ONE_HOUR)
    return vm_ids_dedup(read_table(spark, root, "vm_ids")).join(
        rows.select("resource_id"), "resource_id", "left_anti")


def unknown_reporting_vms(spark: SparkSession, root: str) -> DataFrame:
    """Resource ids that send samples but are not in the id map."""
    s = _samples(spark, root).where(F.col("resource_id").isNotNull())
    stats = s.groupBy("resource_id").agg(F.count(F.lit(1)).alias("sample_count"),
                                         F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return stats.join(read_table(spark, root, "vm_ids").select("resource_id"), "resource_id", "left_anti")


def latest_meter_value(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Most recent reading of every meter of every resource at as_of."""
    return meters.latest_values(_samples(spark, root), as_of)


def late_sample_report(spark: SparkSession, root: str, threshold: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Late-stored samples per meter and sample hour with the worst delay."""
    return meters.late_samples(_samples(spark, root), threshold)


def meter_sample_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample message."""
    d = meters.dedup_samples(_samples(spark, root))
    return d.select("message_id", *[c for c in d.columns if c != "message_id"])


def meter_sample_validation(spark: SparkSession, root: str, clean_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Mark unusable samples and split them from the clean rows into two tables.

    Returns the marked rows (resource_id, counter_name, counter_volume, timestamp, problem).
    """
    marked = meters.validate_samples(_samples(spark, root))
    sinks.write_split(marked, "problem", clean_path or work_path(spark, "meter_samples_clean"),
                      quarantine_path or work_path(spark, "meter_samples_quarantine"))
    return marked.select("resource_id", "counter_name", "counter_volume", "timestamp", "problem")


def cumulative_meter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-interval rates of running-total meters, skipping resets."""
    return meters.cumulative_rates(_samples(spark, root))


def vm_network_rates(spark: SparkSession, root: str) -> DataFrame:
    """Hourly inbound and outbound byte rates per VM from the cumulative network counters."""
    return meters.network_rates_hourly(_samples(spark, root))


def meter_store_write(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Lay the samples out as a meter store and return the whole store read back.

    Without ``store``, a new folder under the shared folder is used, so the
    read-back holds exactly this run's rows.
    """
    store = store or work_path(spark, "meter_store", uuid.uuid4().hex)
    meter_store.write_meter_store(_samples(spark, root), store)
    return meter_store.read_meter_store(spark, store)


def vm_cpu_report(spark: SparkSession, root: str, targets: DataFrame | str | list[str], as_of: TimeLike = AS_OF,
                  out_path: str | None = None) -> DataFrame:
    """Last-hour cpu_util of the requested VMs, also written as one text line per VM.

    A single VM, given by its id, without samples in that hour is a LookupError, and nothing is written.
    """
    cpu = meters.cpu_utilization(_samples(spark, root), as_of).select("resource_id", "cpu_utilization")
    return _write_report(cpu, targets, out_path or work_path(spark, "vm_cpu_report"))


def _write_report(cpu: DataFrame, targets: DataFrame | str | list[str], path: str) -> DataFrame:
    report = checkpoint(meters.lookup_resources(cpu, targets))
    if isinstance(targets, str) and report.isEmpty():
        raise LookupError(f"VM {targets} has no CPU samples in this time")
    sinks.write_cpu_report(report, path)
    return report


def cpu_report_from_store(spark: SparkSession, store: str, targets: DataFrame | str | list[str], report_path: str,
                          as_of: TimeLike = AS_OF, duration: dt.timedelta = ONE_HOUR) -> DataFrame:
    """Last-hour cpu_util of the requested VMs, read from the day folders of the meter store
    that cover the window, written as one text line per VM; returns this run's rows (computed once)."""
    window = meter_store.read_meter_window(spark, store, meters.CPU_METER, as_of, duration)
    cpu = meters.avg_per_resource(window.where(F.col("resource_id").isNotNull())
                                  .select("resource_id", "counter_volume"))
    return _write_report(cpu.select("resource_id", F.col("avg_volume").alias("cpu_utilization")), targets, report_path)


def cpu_anomaly_hours(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    """Hours in which a VM's mean cpu_util is more than ``limit`` deviations from its usual one."""
    return meters.anomalous_hours(meters.hourly_average(_samples(spark, root)), limit)


def project_usage_statement(spark: SparkSession, root: str) -> DataFrame:
    """CPU hours and network bytes per project and day, with the number of VMs that they come from."""
    usage = meters.daily_usage(_samples(spark, root)).join(vm_info_dedup(read_table(spark, root, "vm_info")), "resource_id", "left")
    return usage.groupBy("project", "day").agg(F.count(F.lit(1)).alias("vm_count"), *[
        F.sum(c).alias(c) for c in ("cpu_hours", "incoming_bytes", "outgoing_bytes")])


def vm_workload_profiles(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """VMs in up to k groups of similar mean CPU, memory and disk use: (resource_id, cpu_mean, memory_mean, disk_mean, profile)."""
    loads = {"cpu_util": "cpu_mean", "memory.usage": "memory_mean", "disk.read.bytes.rate": "disk_mean"}
    return k_means(typical_load(_samples(spark, root), loads), list(loads.values()), k)


def vm_configuration_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each VM kept its host, flavor and state, rebuilt from its samples."""
    return timelines.configuration_periods(_samples(spark, root))


def host_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Per hypervisor host, the moment at which its VMs together used the most CPU."""
    return timelines.host_peaks(_samples(spark, root), vm_info_dedup(read_table(spark, root, "vm_info")))


def load_text_samples(samples: DataFrame, clean_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Samples whose times came as text, with zone-less times; those with an unreadable time have NULL.

    Readable rows are written to the clean table, the others, with the text, to the quarantine table.
    """
    spark = samples.sparkSession
    read = meters.normalize_times(samples)
    sinks.write_split(read, "problem", clean_path or work_path(spark, "text_samples_clean"),
                      quarantine_path or work_path(spark, "text_samples_quarantine"), only_quarantined=("time_text",))
    return read.drop("problem", "time_text")

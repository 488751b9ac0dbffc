"""Next-hour CPU forecast per VM from its own hourly means.

Hourly means scatter around a VM's usual level much more than the level moves,
so the forecast is that level: the mean of all its hours, each weighted by its
samples. The latest hour and the trend are reported beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_forecast(hourly: DataFrame) -> DataFrame:
    """(resource_id, forecast_hour, forecast_cpu, history_hours, last_hour_cpu, trend_per_hour).

    One partial aggregation of (resource_id, hour_start, cpu_utilization, sample_count).
    The trend is the slope of a least-squares line, NULL for a single hour.
    """
    x = F.timestamp_diff("HOUR", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour_start")).cast("double")
    h = hourly.select("resource_id", "hour_start", x.alias("x"), F.col("cpu_utilization").alias("y"), "sample_count")
    agg = h.groupBy("resource_id").agg(
        (F.sum(F.col("y") * F.col("sample_count")) / F.sum("sample_count")).alias("level"),
        F.regr_slope("y", "x").alias("slope"), F.count(F.lit(1)).alias("history_hours"),
        F.max(F.struct("hour_start", "y")).alias("last"))
    return agg.select(
        "resource_id",
        (F.col("last.hour_start") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        F.greatest("level", F.lit(0.0)).alias("forecast_cpu"),
        "history_hours", F.col("last.y").alias("last_hour_cpu"),
        F.col("slope").alias("trend_per_hour"))

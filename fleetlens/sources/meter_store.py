"""The meter store: Parquet files under ``<root>/<counter_name>/<yyyy>/<mm>/<dd>/<hh>/``.

Folder names carry no ``key=value`` pairs, so reading a folder back adds no
column; readers list the day folders a time window needs and never scan the
rest of the tree.

Writing goes through a session catalog table whose partitions are given
these plain locations; Spark's dynamic partition overwrite then replaces
exactly the hour folders present in the new data and leaves the others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import TimeLike, days_covering, in_closed_range, trailing_bounds
from fleetlens.operators.common import broadcast_if_small
from fleetlens.schemas import METER_SAMPLES, conform
from fleetlens.session import checkpoint

_PARTS = ["_meter", "_yyyy", "_mm", "_dd", "_hh"]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def hour_folder(root: str, meter: str, yyyy: str, mm: str, dd: str, hh: str) -> str:
    return f"{root.rstrip('/')}/{meter}/{yyyy}/{mm}/{dd}/{hh}"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _with_folders(samples: DataFrame) -> DataFrame:
    rows = conform(samples, METER_SAMPLES, "meter_samples").where(F.col("timestamp").isNotNull())
    ts = F.col("timestamp")
    return rows.select(
        "*", F.col("counter_name").alias("_meter"), F.date_format(ts, "yyyy").alias("_yyyy"),
        F.date_format(ts, "MM").alias("_mm"), F.date_format(ts, "dd").alias("_dd"),
        F.date_format(ts, "HH").alias("_hh"))


# Target rows per Parquet file in a folder; a folder with more rows is split over several files.
ROWS_PER_FILE = 2_000_000


def _folder_stats(parts: DataFrame) -> list:
    """Row count per (meter, hour) folder; one row per folder, so it grows with meters x hours only."""
    return parts.groupBy(*_PARTS).agg(F.count(F.lit(1)).alias("_rows")).collect()


def _insert(parts: DataFrame, folders: list, root: str, overwrite: bool,
            rows_per_file: int = ROWS_PER_FILE) -> None:
    """Insert rows into their hour folders through a session table with one partition per folder.

    Each folder gets ceil(rows / rows_per_file) write slots (rows are spread
    over them by a hash of message_id), and the shuffle has exactly one
    partition per slot: small folders are written in parallel, and a folder
    holding a large share of the data is split instead of landing in one task.
    """
    spark = parts.sparkSession
    table = f"fleetlens_meter_store_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in METER_SAMPLES.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}, {', '.join(p + ' string' for p in _PARTS)}) "
              f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY ({', '.join(_PARTS)}) LOCATION {_sql_text(root)}")
    try:
        specs = []
        for f in folders:
            spec = ", ".join(f"{p} = {_sql_text(f[p])}" for p in _PARTS)
            specs.append(f"PARTITION ({spec}) LOCATION {_sql_text(hour_folder(root, *[f[p] for p in _PARTS]))}")
        for i in range(0, len(specs), 500):
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs[i:i + 500]))
        slots = [(*[f[p] for p in _PARTS], max(1, -(-f["_rows"] // rows_per_file))) for f in folders]
        slot_table = spark.createDataFrame(slots, ", ".join(f"{p} string" for p in _PARTS) + ", _slots long")
        spread = (parts.join(F.broadcast(slot_table), _PARTS)
                  .withColumn("_slot", F.pmod(F.xxhash64("message_id"), F.col("_slots"))))
        (spread.select(*[f.name for f in METER_SAMPLES.fields], *_PARTS, "_slot")
         .repartition(sum(s[-1] for s in slots), *_PARTS, "_slot")
         .drop("_slot")
         .write.insertInto(table, overwrite=overwrite))
    finally:
        # The table is external: dropping it forgets the catalog entry and keeps the files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def write_meter_store(samples: DataFrame, root: str) -> None:
    """Write every sample once into the hour folder of its own counter_name and timestamp.

    Rewriting data for an hour replaces that hour's folder only. The list of
    (meter, hour) folders and their row counts is gathered with one
    aggregation; it grows with the time span and the number of meters, not
    with the row count.
    """
    parts = _with_folders(samples)
    folders = _folder_stats(parts)
    if folders:
        _insert(parts, folders, root, overwrite=True)


def insert_new_messages(samples: DataFrame, root: str, distinct: bool = False) -> None:
    """Append the samples whose message_id is not yet stored in the hour folders they belong to.

    Copies of a message share its meter and sample time, hence its folder,
    so only those folders are read for the check. Inserting the same rows
    twice leaves the store unchanged. ``distinct`` tells that no message_id
    repeats within ``samples``, which saves a shuffle of all rows. Only ids
    are compared with the store, and the few that it has are then left out.
    """
    spark = samples.sparkSession
    parts = _with_folders(samples)
    parts = (parts if distinct else parts.dropDuplicates(["message_id"])).persist()
    try:
        folders = _folder_stats(parts)
        if not folders:
            return
        present = [hour_folder(root, *[f[p] for p in _PARTS]) for f in folders]
        present = [p for p in present if path_exists(spark, p)]
        fresh = parts
        if present:
            stored = spark.read.schema(METER_SAMPLES).parquet(*present).select("message_id")
            known = checkpoint(parts.select("message_id").join(stored, "message_id", "left_semi"))
            fresh = parts.join(broadcast_if_small(known), "message_id", "left_anti")
        _insert(fresh, folders, root, overwrite=False)
    finally:
        parts.unpersist()


def day_paths(spark: SparkSession, root: str, meter: str, start: dt.datetime, end: dt.datetime,
              skip_missing: bool = True) -> list[str]:
    """One glob per calendar day of [start, end] that has a folder, without repeats."""
    paths = []
    for day in days_covering(start, end):
        folder = f"{root.rstrip('/')}/{meter}/{day:%Y}/{day:%m}/{day:%d}"
        if skip_missing and not path_exists(spark, folder):
            continue
        paths.append(folder + "/*")
    return list(dict.fromkeys(paths))


def read_meter_window(spark: SparkSession, root: str, meter: str, as_of: TimeLike,
                      duration: dt.timedelta) -> DataFrame:
    """The meter's stored rows with as_of - duration <= timestamp <= as_of, read from the covering days only."""
    start, end = trailing_bounds(as_of, duration)
    return read_meter_range(spark, root, meter, start, end)


def read_meter_range(spark: SparkSession, root: str, meter: str, start: TimeLike, end: TimeLike) -> DataFrame:
    from fleetlens.functions.timeutil import to_datetime
    s, e = to_datetime(start), to_datetime(end)
    paths = day_paths(spark, root, meter, s, e)
    if not paths:
        return spark.createDataFrame([], METER_SAMPLES)
    df = spark.read.schema(METER_SAMPLES).parquet(*paths)
    return df.where((F.col("counter_name") == meter) & in_closed_range("timestamp", s, e))


def read_meter_store(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the store."""
    return spark.read.schema(METER_SAMPLES).option("recursiveFileLookup", "true").parquet(root)


METER_PLACEHOLDER = "METER_NAME_HERE"


def meter_paths(spark: SparkSession, paths: str | list[str], meter: str, start: TimeLike | None = None,
                end: TimeLike | None = None, zero_pad: bool = True) -> list[str]:
    """Expand path templates into the paths to scan for one meter.

    ``paths`` is a list, or a comma-separated text (a comma inside ``{...}``
    stays part of its glob). ``METER_NAME_HERE`` is replaced by the meter.
    Given a window, the placeholders ``<year>``, ``<month>`` and ``<day>`` are
    expanded for every day the window touches, zero-padded or not. Repeated
    paths are kept once, and concrete paths that do not exist are skipped.
    """
    from fleetlens.functions.timeutil import to_datetime
    items = _split_paths(paths) if isinstance(paths, str) else list(paths)
    items = [p.replace(METER_PLACEHOLDER, meter) for p in items]
    out = []
    for p in items:
        if start is not None and end is not None and "<day>" in p:
            for day in days_covering(to_datetime(start), to_datetime(end)):
                fmt = (lambda v, w: f"{v:0{w}d}") if zero_pad else (lambda v, w: str(v))
                out.append(p.replace("<year>", str(day.year)).replace("<month>", fmt(day.month, 2))
                           .replace("<day>", fmt(day.day, 2)))
        else:
            out.append(p)
    out = list(dict.fromkeys(out))
    return [p for p in out if any(ch in p for ch in "*?[{") or path_exists(spark, p)]


def _split_paths(text: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur).strip())
    return [p for p in parts if p]


def read_meter(spark: SparkSession, paths: str | list[str], meter: str, start: TimeLike | None = None,
               end: TimeLike | None = None, zero_pad: bool = True) -> DataFrame:
    """Scan all expanded paths of one meter as one table with the declared schema.

    Globs that match nothing are dropped first, since Spark fails on them.
    """
    expanded = meter_paths(spark, paths, meter, start, end, zero_pad)
    present = [p for p in expanded if _glob_matches(spark, p)]
    if not present:
        return spark.createDataFrame([], METER_SAMPLES)
    return spark.read.schema(METER_SAMPLES).parquet(*present)


def _glob_matches(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0

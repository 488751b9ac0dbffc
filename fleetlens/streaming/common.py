"""Stream sources, event-time helpers and query runners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.schemas import check_schema

EPOCH_NTZ = "1970-01-01 00:00:00"


def event_time(ntz: Column | str) -> Column:
    """A timestamp whose epoch microseconds are the zone-less value read as UTC."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), c))


def wall_clock(ts: Column | str) -> Column:
    """Inverse of ``event_time``: back to the zone-less value."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def read_stream(spark: SparkSession, path: str, schema: T.StructType, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files arriving under ``path`` with the declared schema.

    Files already present are checked first: a missing or retyped declared
    column fails the job before it starts (a retyped column in a later file
    fails the batch that reads it).
    """
    existing = _existing_schema(spark, path)
    if existing is not None:
        check_schema(spark.createDataFrame([], existing), schema, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _existing_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.parquet(path).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def start_file_sink(df: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                    partition_by: list[str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append to a Parquet table; the file sink's commit log makes the output exactly-once."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))

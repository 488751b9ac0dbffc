"""Declared schemas of the telemetry, inventory and rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.functions.timeutil import parse_time

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


METER_SAMPLES = _schema(
    ("resource_id", S), ("counter_name", S), ("counter_type", S), ("counter_unit", S),
    ("counter_volume", D), ("timestamp", NTZ), ("recorded_at", NTZ), ("message_id", S),
    ("project_id", S), ("user_id", S), ("resource_metadata", S))

FLOW_SAMPLES = _schema(
    ("src_mac", S), ("dst_mac", S), ("bandwidth", D), ("timestamp", NTZ), ("switch_id", S))

PACKETS = _schema(
    ("packet_id", L), ("ts", NTZ), ("ingested_at", NTZ), ("src_ip", S), ("src_port", I),
    ("dst_ip", S), ("dst_port", I), ("protocol", S), ("tcp_flags", I), ("payload", S))

PORT_PACKETS = _schema(*[(f.name, f.dataType) for f in PACKETS.fields], ("dst_mac", S))

VM_INFO = _schema(("resource_id", S), ("project", S), ("user_name", S), ("hostname", S))
VM_IDS = _schema(("resource_id", S), ("id", L))
VM_MACS = _schema(("mac", S), ("resource_id", S))

CONTENT_RULES = _schema(
    ("sid", I), ("action", S), ("protocol", S), ("dst_port", I), ("content", S), ("nocase", B))
GROUP_RULES = _schema(
    ("group_name", S), ("protocol", S), ("port_min", I), ("port_max", I), ("remote_cidr", S))
HOST_GROUPS = _schema(("host_ip", S), ("group_name", S))

TABLES: dict[str, T.StructType] = {
    "meter_samples": METER_SAMPLES,
    "flow_samples": FLOW_SAMPLES,
    "packets": PACKETS,
    "port_packets": PORT_PACKETS,
    "vm_info": VM_INFO,
    "vm_ids": VM_IDS,
    "vm_macs": VM_MACS,
    "content_rules": CONTENT_RULES,
    "group_rules": GROUP_RULES,
    "host_groups": HOST_GROUPS,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, table: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    retyped = [f"{f.name}: {actual[f.name].simpleString()} instead of {f.dataType.simpleString()}"
               for f in schema.fields if f.name in actual and actual[f.name] != f.dataType]
    if missing or retyped:
        problems = ([f"missing {', '.join(missing)}"] if missing else []) + retyped
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Check the declared columns and keep exactly them, in declared order.

    Times may also come as text, with or without a zone offset; see ``parse_time``.
    """
    texts = [f.name for f in schema.fields if f.dataType == NTZ and f.name in df.columns and df.schema[f.name].dataType == S]
    df = df.withColumns({name: parse_time(name) for name in texts})
    check_schema(df, schema, table)
    return df.select(*[f.name for f in schema.fields])

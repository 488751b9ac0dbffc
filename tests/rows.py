"""Builders of small test tables with the declared schemas (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fleetlens.schemas import (CONTENT_RULES, FLOW_SAMPLES, GROUP_RULES, HOST_GROUPS, METER_SAMPLES, PACKETS,
                               VM_IDS, VM_INFO, VM_MACS)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


_counter = iter(range(1, 10**9))


def sample(resource_id, counter_name, volume, when, **extra):
    row = {"resource_id": resource_id, "counter_name": counter_name, "counter_volume": volume,
           "timestamp": ts(when) if isinstance(when, str) else when, "counter_type": "gauge",
           "counter_unit": "%", "recorded_at": ts(when) if isinstance(when, str) else when,
           "message_id": f"m{next(_counter)}"}
    row.update(extra)
    return row


def samples(spark, rows):
    return table(spark, METER_SAMPLES, rows)


def flows(spark, rows):
    return table(spark, FLOW_SAMPLES, [dict(src_mac=s, dst_mac=d, bandwidth=b, timestamp=ts(t), switch_id="sw")
                                       for s, d, b, t in rows])


def packets(spark, rows):
    return table(spark, PACKETS, rows)


def packet(pid, when, src="10.0.0.1", dst="10.1.0.1", protocol="tcp", port=80, flags=2, payload=None):
    t = ts(when) if isinstance(when, str) else when
    return {"packet_id": pid, "ts": t, "ingested_at": t, "src_ip": src, "dst_ip": dst, "protocol": protocol,
            "dst_port": port, "tcp_flags": flags, "payload": payload, "src_port": 40000}


SCHEMAS = {"vm_info": VM_INFO, "vm_ids": VM_IDS, "vm_macs": VM_MACS, "content_rules": CONTENT_RULES,
           "group_rules": GROUP_RULES, "host_groups": HOST_GROUPS}

import datetime as dt
import json
from collections import Counter

import pytest

from fleetlens.__main__ import jobs, keyword_arguments, main
from fleetlens.plans import graph_jobs, meter_jobs
from fleetlens.sources.inventory import key_ranges
from tests.rows import SCHEMAS, flows, sample, samples, table


def test_numbers_get_the_type_of_the_default():
    found = keyword_arguments(jobs()["k_hop_neighborhood"], ["k=2", "as_of=2026-05-05 00:15:00"])
    assert found == {"k": 2, "as_of": dt.datetime(2026, 5, 5, 0, 15)}


def test_unknown_parameter_is_an_error():
    with pytest.raises(ValueError, match="no parameter depth"):
        keyword_arguments(jobs()["k_hop_neighborhood"], ["depth=2"])


@pytest.fixture
def recent(spark, scratch):
    """A folder with two VMs that talked to each other some minutes ago, and one long ago."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)  # the test session's zone is UTC
    at = str(now - dt.timedelta(minutes=10))
    long_ago = str(now - dt.timedelta(days=2))
    tables = {
        "meter_samples": samples(spark, [sample("vm-a", "cpu_util", 10.0, at), sample("vm-a", "cpu_util", 20.0, at),
                                         sample("vm-a", "cpu_util", 99.0, long_ago), sample("vm-b", "cpu_util", 5.0, at), sample("vm-c", "cpu_util", 7.0, long_ago)]),
        "flow_samples": flows(spark, [("00:00:00:00:00:0a", "00:00:00:00:00:0b", 100.0, at), ("00:00:00:00:00:0a", "00:00:00:00:00:0c", 1.0, long_ago)])}
    rows = {"vm_info": [dict(resource_id=f"vm-{x}", project="p", user_name="u", hostname="h") for x in "abc"],
            "vm_ids": [dict(resource_id=f"vm-{x}", id=i) for i, x in enumerate("abc")],
            "vm_macs": [dict(resource_id=f"vm-{x}", mac=f"00:00:00:00:00:0{x}") for x in "abc"]}
    for name, df in {**tables, **{n: table(spark, SCHEMAS[n], r) for n, r in rows.items()}}.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_one_vm_and_the_last_hour_from_now(spark, recent):
    main(["vm_cpu_report", recent, f"{recent}/cpu", "--param", "targets=vm-a", "--param", f"out_path={recent}/report"])
    assert [tuple(r) for r in spark.read.parquet(f"{recent}/cpu").collect()] == [("vm-a", 15.0)]
    assert [r.value for r in spark.read.text(f"{recent}/report").collect()] == ["15.0"]
    main(["connection_graph_document", recent, f"{recent}/graph", "--param", "targets=vm-a", "--param", f"out_path={recent}/documents"])
    document = json.loads(spark.read.parquet(f"{recent}/graph").first().document)
    assert [v["vmid"] for v in document["vms"]] == ["vm-a", "vm-b"]
    assert document["links"] == [{"source": 0, "target": 1, "bandwidth": 100.0}]


@pytest.mark.parametrize("job", [meter_jobs.vm_cpu_report, graph_jobs.connection_graph_document])
def test_an_unknown_vm_is_an_error_and_writes_nothing(spark, recent, job):
    with pytest.raises(LookupError, match="vm-x"):
        job(spark, recent, targets="vm-x", as_of="now", out_path=f"{recent}/nothing")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.text(f"{recent}/nothing")


@pytest.mark.parametrize("parts", [1, 2, 7, 300])
def test_key_ranges_meet_every_row_once(spark, parts):
    keys = [f"{i:02x}:{i:02x}" for i in range(256)] + [f"{i * 257:04x}-uuid" for i in range(256)] + ["", "zz", "FF-upper", None]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, key string")
    ranges = key_ranges("key", parts)
    assert len(ranges) == parts
    found = rows.selectExpr("i", f"filter(array({', '.join(f'if({r}, {n}, null)' for n, r in enumerate(ranges))}), x -> x is not null) as parts").collect()
    assert all(len(r.parts) == 1 for r in found)
    assert max(Counter(r.parts[0] for r in found).values()) <= 2 * len(keys) / parts + 4

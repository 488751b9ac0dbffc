"""Periods, joint peaks and the reach of attacks, on a few rows made up for each case."""

from __future__ import annotations

import datetime as dt
import random

from fleetlens.operators import impact, timelines

DAY = dt.datetime(2026, 5, 4)
SAMPLE = ("resource_id string, counter_name string, counter_volume double, timestamp timestamp_ntz, recorded_at timestamp_ntz, "
          "message_id string, resource_metadata string")


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def sample(vm, hours, load=None, text=None, stored=0):
    return vm, "cpu_util", load, at(hours), at(hours + stored), f"{vm}-{hours}-{stored}", text


def test_a_configuration_that_returns_begins_a_new_period(spark):
    big, small = '{"flavor": "big"}', '{"flavor": "small", "state": 5}'
    rows = [sample("a", 1, text=big), sample("a", 1.1, text=big), sample("a", 9, text=small), sample("a", 9, text=big, stored=1),
            sample("a", 20, text=small), sample("a", 21, text="[1]"), sample("a", 22, text=big), sample("b", 3, text="{}"), sample(None, 1, text=big)]
    got = timelines.configuration_periods(spark.createDataFrame(rows * 2, SAMPLE)).orderBy("resource_id", "valid_from").collect()
    assert [tuple(r) for r in got] == [
        ("a", None, "big", None, at(1), at(20)), ("a", None, "small", None, at(20), at(22)), ("a", None, "big", None, at(22), None),
        ("b", None, None, None, at(3), None)]


def test_a_reading_counts_for_an_hour_and_not_longer(spark):
    info = spark.createDataFrame([("a", " H1 "), ("b", "h1"), ("c", "h2"), ("d", None)], "resource_id string, hostname string")
    rows = [sample("a", 1.5, 60.0), sample("b", 2.5, 50.0), sample("b", 2.75, 70.0), sample("c", 5, 0.0), sample("c", 30, 0.0), sample("d", 1, 99.0)]
    got = {r.hostname: tuple(r)[1:] for r in timelines.host_peaks(spark.createDataFrame(rows, SAMPLE), info).collect()}
    assert got == {"h1": (110.0, at(2.5), 2), "h2": (0.0, at(5), 1)}


def test_exposure_follows_chains_at_one_moment_and_never_goes_back_in_time(spark):
    rnd = random.Random(4)
    names = "abcdefghijkl"
    flows = [(rnd.choice(names).upper(), rnd.choice(names), at(rnd.randrange(6))) for _ in range(40)] + [("x", "a", at(0)), (None, "b", at(1))]
    hits = [("a", at(2)), ("a", at(4)), ("c", at(5)), (None, at(0)), ("unknown", at(0))]
    want = {"a": at(2), "c": at(5)}
    for _ in names:
        for src, dst, when in flows:
            if src and src.lower() in want and want[src.lower()] <= when:
                want[dst] = min(when, want.get(dst, when))
    macs = spark.createDataFrame([(n, n, i) for i, n in enumerate(names)], "mac string, resource_id string, id long")
    got = impact.exposure(spark.createDataFrame(hits, "mac string, ts timestamp_ntz"),
                          spark.createDataFrame(flows, "src_mac string, dst_mac string, timestamp timestamp_ntz"), macs).collect()
    assert {r.resource_id: r.exposed_at for r in got} == want and len(want) > 3
    assert {r.resource_id: r.first_hit for r in got if r.first_hit} == {"a": at(2), "c": at(5)}


def test_an_attack_lasts_over_minutes_until_a_gap(spark):
    times = [0, 50, 100, 160, 221, 222]  # seconds; the last gap but one is 61 s
    alerts = spark.createDataFrame([(i, at(1) + dt.timedelta(seconds=s), f"s{i % 2}", "M") for i, s in enumerate(times)],
                                   "packet_id long, ts timestamp_ntz, src_ip string, dst_mac string")
    macs = spark.createDataFrame([("m", "a", 1)], "mac string, resource_id string, id long")
    attacks = impact.attacks_on_vms(alerts, macs)
    samples = spark.createDataFrame([sample("a", 0, 10.0), sample("a", 1, None), sample("a", 1.5, 30.0), sample("a", 2.01, 60.0)], SAMPLE)
    got = sorted(tuple(r) for r in impact.load_around(attacks, samples).collect())
    second = dt.timedelta(seconds=1)
    assert got == [("a", at(1), at(1) + 160 * second, 4, 2, 5.0, 15.0), ("a", at(1) + 221 * second, at(1) + 222 * second, 2, 2, 0.0, 45.0)]


def test_peers_of_a_hub_are_counted_without_pairing_them_with_every_device(spark):
    # VM 0 talks to all others and depends on every switch; the others talk to their next one and depend on one switch each.
    n, switches = 60, 12
    names = [f"vm{i:02d}" for i in range(n)]
    depends = {(f"s{s:02d}", 0) for s in range(switches)} | {(f"s{i % switches:02d}", i) for i in range(1, n)}
    talks = {(0, i) for i in range(1, n)} | {(i, i + 1) for i in range(1, n - 1)}
    frame = lambda rows, schema: spark.createDataFrame(list(rows), schema)
    inputs = (frame((("switch", s, names[i]) for s, i in depends), "device_type string, device string, resource_id string"),
              frame(talks, "src long, dst long"), frame(((v, "p") for v in names), "resource_id string, project string"),
              frame(((v, i) for i, v in enumerate(names)), "resource_id string, id long"))
    both = talks | {(b, a) for a, b in talks}
    expected = {}
    for s in {s for s, _ in depends}:
        own = {i for d, i in depends if d == s}
        expected[s] = (len(own), 1, len({b for a, b in both if a in own} - own))
    for hubs in (1, 3, 8):
        got = impact.maintenance_impact(*inputs, hubs=hubs)
        assert {r.device: (r.vm_count, r.project_count, r.peer_count) for r in got.collect()} == expected

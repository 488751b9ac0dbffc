"""Packet rules on hand-made packets, and the bucketed SYN rule against a direct evaluation."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import rules
from fleetlens.operators.common import with_previous
from tests.rows import SCHEMAS, packet, packets, table, ts

T0 = ts("2024-01-02 00:00:00")


def _syn_train(start_pid, n, step_ms, src="10.0.0.9", flags=2):
    return [packet(start_pid + i, T0 + dt.timedelta(milliseconds=step_ms * i), src=src, flags=flags) for i in range(n)]


def _flagged(spark, rows, **kw):
    return sorted(r.packet_id for r in rules.syn_flood_alerts(packets(spark, rows), **kw).collect())


def test_syn_flood_thresholds(spark):
    assert _flagged(spark, _syn_train(1, 12, 100)) == [11, 12]
    assert _flagged(spark, _syn_train(1, 11, 200)) == []              # the first is exactly 2 s old
    same = [packet(i, T0) for i in range(1, 12)]
    assert _flagged(spark, same) == [11]                              # ties ordered by packet_id
    assert _flagged(spark, _syn_train(1, 12, 100, flags=18)) == []    # SYN+ACK is not a SYN
    copies = _syn_train(1, 12, 100)
    assert _flagged(spark, copies + copies[:3]) == [11, 12]           # redelivered packets count once


def _direct(rows, count=10, seconds=2.0):
    by_src = {}
    seen = set()
    for r in rows:
        if r["protocol"] == "tcp" and r["tcp_flags"] == 2 and r["packet_id"] not in seen:
            seen.add(r["packet_id"])
            by_src.setdefault(r["src_ip"], []).append((r["ts"], r["packet_id"]))
    out = []
    for items in by_src.values():
        items.sort()
        for i, (t, pid) in enumerate(items):
            if i >= count and (t - items[i - count][0]).total_seconds() < seconds:
                out.append(pid)
    return sorted(out)


def test_bucketed_syn_rule_equals_direct_evaluation(spark):
    rnd = random.Random(7)
    rows = []
    for pid in range(1, 3000):
        src = rnd.choice(["10.0.0.1", "10.0.0.2", "198.51.100.3"])
        gap = rnd.choice([0, 0, 50, 120, 400, 2500])
        rows.append(packet(pid, T0 + dt.timedelta(milliseconds=rnd.randrange(0, 60_000) + gap), src=src,
                           flags=rnd.choice([2, 2, 2, 18, 16])))
    rows += [dict(r) for r in rows[:50]]
    expected = _direct(rows)
    for bucket in (3, 7, 60):
        assert _flagged(spark, rows, bucket_seconds=bucket) == expected


def test_with_previous_equals_plain_lag(spark):
    rnd = random.Random(11)
    data = [("k" + str(rnd.randrange(3)), T0 + dt.timedelta(minutes=rnd.randrange(0, 5000)), i, float(i))
            for i in range(400)]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, i long, v double")
    from fleetlens.functions.timeutil import floor_to
    got = {r.i: r.prev_v for r in with_previous(df, ["k"], ["t", "i"], ["v"], floor_to("t", "1 hour")).collect()}
    expected = {}
    for k in {d[0] for d in data}:
        items = sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[2]))
        for a, b in zip([None] + items[:-1], items):
            expected[b[2]] = None if a is None else a[3]
    assert got == expected


# Signature rules made up for the tests.
RULES = [dict(sid=5000001, action="reject", protocol="tcp", dst_port=80, content="page_id=2", nocase=True),
         dict(sid=5000002, action="reject", protocol="tcp", dst_port=80, content="inject", nocase=True),
         dict(sid=5000003, action="drop", protocol="tcp", dst_port=None, content="Étape", nocase=True),
         dict(sid=5000004, action="reject", protocol="tcp", dst_port=80, content="CaSe", nocase=False)]


def test_content_rules(spark):
    p = packets(spark, [
        packet(1, T0, flags=24, payload="GET /?PAGE_ID=2&q=inject"),
        packet(2, T0, flags=24, payload="GET /?page_id=20"),
        packet(3, T0, port=8080, flags=24, payload="inject"),
        packet(4, T0, protocol="udp", flags=None, payload="inject"),
        packet(5, T0, flags=24, payload=None),
        packet(6, T0, port=443, flags=24, payload="étape"),    # non-ASCII letters must match exactly
        packet(7, T0, port=443, flags=24, payload="ÉTAPE"),
        packet(8, T0, flags=24, payload="case"),
    ])
    r = table(spark, SCHEMAS["content_rules"], RULES)
    got = sorted((a.packet_id, a.sid) for a in rules.content_alerts(p, r).collect())
    assert got == [(1, 5000001), (1, 5000002), (2, 5000001), (7, 5000003)]
    verdicts = {v.packet_id: (v.verdict, v.sid) for v in
                rules.packet_verdicts(p, rules.all_alerts(rules.syn_flood_alerts(p), rules.content_alerts(p, r))).collect()}
    assert verdicts[1] == ("reject", 5000001) and verdicts[5] == ("pass", None) and verdicts[7] == ("drop", 5000003)


def test_security_group_audit(spark):
    hg = table(spark, SCHEMAS["host_groups"], [dict(host_ip="10.1.1.1", group_name="db"),
                                               dict(host_ip="10.1.1.2", group_name="default")])
    gr = table(spark, SCHEMAS["group_rules"], [
        dict(group_name="db", protocol="tcp", port_min=3306, port_max=3306, remote_cidr="10.0.0.0/8"),
        dict(group_name="db", protocol="icmp")])
    p = packets(spark, [
        packet(1, T0, src="10.255.255.255", dst="10.1.1.1", port=3306),
        packet(2, T0, src="11.0.0.0", dst="10.1.1.1", port=3306),
        packet(3, T0, src="10.0.0.1 ", dst="10.1.1.1", port=3306),      # trailing blank: malformed
        packet(4, T0, src="fe80::1", dst="10.1.1.1", protocol="icmp", port=None, flags=None),
        packet(5, T0, dst="10.1.1.2"),
        packet(6, T0, dst="10.9.9.9"),
        packet(7, T0, src="10.0.0.256", dst="10.1.1.1", port=3306),
    ])
    got = {r.packet_id: r.status for r in rules.security_group_audit(p, hg, gr).collect()}
    assert got == {1: "allowed", 2: "unmatched", 3: "unmatched", 4: "allowed", 5: "unmatched", 6: "unbound",
                   7: "unmatched"}
    allow = {r.host_ip: r.rule_count for r in rules.host_allow_rules(hg, gr).collect()}
    assert allow == {"10.1.1.1": 2, "10.1.1.2": 0}


def test_flood_episodes(spark):
    rows = _syn_train(1, 15, 100) + _syn_train(100, 15, 100, src="10.0.0.9")
    for r in rows[15:]:
        r["ts"] = r["ts"] + dt.timedelta(minutes=5)
    alerts = rules.syn_flood_alerts(packets(spark, rows))
    eps = sorted((e.episode_start, e.episode_end, e.alert_count) for e in rules.flood_episodes(alerts).collect())
    assert [c for _, _, c in eps] == [5, 5]


def test_row_audit_equals_batch_audit(spark):
    from fleetlens.sources.tables import Tables
    from tests.conftest import data_dir
    t = Tables(spark, f"{data_dir()}/odd")
    batch = sorted(tuple(r) for r in rules.security_group_audit(t.packets, t.host_groups, t.group_rules).collect())
    rows = sorted(set(tuple(r) for r in rules.audit_rows(t.packets, t.host_groups, t.group_rules).collect()))
    assert batch == rows


def test_host_allow_rules_sorted_null_first(spark):
    from fleetlens.sources.tables import Tables
    from tests.conftest import data_dir
    t = Tables(spark, f"{data_dir()}/odd")
    groups = {}
    for r in t.host_groups.collect():
        groups.setdefault(r.host_ip, set()).add(r.group_name)
    rule_rows = set(tuple(r) for r in t.group_rules.collect())

    def key(rule):
        return tuple((v is not None, v if v is not None else "") for v in rule)
    for r in rules.host_allow_rules(t.host_groups, t.group_rules).collect():
        expected = sorted((x for x in rule_rows if x[0] in groups[r.host_ip]), key=key)
        assert [tuple(x) for x in r.rules] == expected and r.rule_count == len(expected)
    assert rules.host_allow_rules(t.host_groups, t.group_rules).count() == len(groups)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 8000), st.sampled_from([2, 2, 18])),
                min_size=0, max_size=60),
       st.sampled_from([1, 3, 60]))
def test_syn_rule_property(spark, events, bucket):
    rows = [packet(i + 1, T0 + dt.timedelta(milliseconds=ms), src=f"10.0.0.{s}", flags=f)
            for i, (s, ms, f) in enumerate(events)]
    rows += [dict(r) for r in rows[:5]]
    if not rows:
        return
    assert _flagged(spark, rows, bucket_seconds=bucket) == _direct(rows)


def test_rules_admit_what_the_audit_allows(spark):
    rnd = random.Random(8)
    blocks = [None, "0.0.0.0/0", "10.0.0.0/8", "10.1.2.77/24", "10.1.2.3/32", "10.1.2.3/33", "10.1.2", "300.1.1.1/8", "128.0.0.0/1"]
    group_rules = [dict(group_name=rnd.choice("ab"), protocol=rnd.choice(["tcp", "udp", "icmp"]), port_min=low, port_max=low and low + 10, remote_cidr=block)
                   for low in (None, 20, 75) for block in blocks]
    groups = table(spark, SCHEMAS["group_rules"], group_rules).dropDuplicates()
    hosts = table(spark, SCHEMAS["host_groups"], [dict(host_ip=h, group_name=g) for h, g in (("10.1.0.1", "a"), ("10.1.0.1", "b"), ("10.1.0.2", "b"), ("10.1.0.3", "c"))])
    rows = [packet(i, T0 + dt.timedelta(seconds=i), src=rnd.choice(["10.1.2.3", "10.1.2.4", "10.9.9.9", "200.1.1.1", "::1", "", "junk", "1.2.3.4.5"]),
                   dst=f"10.1.0.{rnd.randint(1, 4)}", protocol=rnd.choice(["tcp", "udp", "icmp"]), port=rnd.choice([None, 20, 30, 31, 80])) for i in range(600)]
    seen = packets(spark, rows + rows[:50])
    bound = {(r.host_ip, r.group_name) for r in hosts.collect()}

    def admits(rule, p) -> bool:
        try:
            inside = rule.remote_cidr is None or ipaddress.IPv4Address(p["src_ip"]) in ipaddress.IPv4Network(rule.remote_cidr, strict=False)
        except ValueError:
            inside = False
        port = rule.port_min is None or p["dst_port"] is not None and rule.port_min <= p["dst_port"] <= rule.port_max
        return inside and port and rule.protocol == p["protocol"] and (p["dst_ip"], rule.group_name) in bound

    want = {r: [p["ts"] for p in rows if admits(r, p)] for r in groups.collect()}
    found = {tuple(r[:5]): (r.packet_count, r.last_used) for r in rules.rule_usage(seen, hosts, groups).collect()}
    assert found == {tuple(r): (len(times), max(times, default=None)) for r, times in want.items()}
    allowed = rules.security_group_audit(seen, hosts, groups).where("status = 'allowed'").count()
    assert allowed == sum(any(admits(r, p) for r in want) for p in rows)

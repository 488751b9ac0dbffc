"""Traffic rules over decoded packet logs: SYN flood rate rule, payload signatures,
per-packet verdicts and the security-group ingress audit.

Packets delivered more than once share a packet_id and are equal in every
column; each packet_id counts once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.addresses import cidr_bounds, cidr_prefix, in_range, ipv4_to_long
from fleetlens.functions.text import ascii_lower
from fleetlens.functions.timeutil import floor_to
from fleetlens.operators.common import broadcast_if_small, numbered, top_k, with_sequence

# The SYN flood rule: more than `count` SYNs from one source within `seconds`.
SYN_FLOOD_SID = 5000000
SYN_FLOOD_ACTION = "drop"
SYN_FLAG = 2
ALERT_COLUMNS = ["packet_id", "ts", "src_ip", "sid", "action"]


def syn_packets(packets: DataFrame) -> DataFrame:
    """Connection-opening packets: TCP with SYN as the only flag."""
    return packets.where((F.col("protocol") == "tcp") & (F.col("tcp_flags") == SYN_FLAG))


def _micros(c: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def with_context_buckets(rows: DataFrame, t_us: Column, span_us: int, context_us: int) -> DataFrame:
    """Each row in its own time bucket ``_b`` (``_ctx`` false) and, when it lies in the last
    ``context_us`` of that bucket, also in the next one as context (``_ctx`` true); one pass."""
    b = F.floor(t_us / span_us)
    buckets = F.when((t_us % span_us) >= span_us - context_us, F.array(b, b + 1)).otherwise(F.array(b))
    return (rows.withColumn("_b", F.explode(buckets))
            .withColumn("_ctx", F.col("_b") != F.floor(t_us / span_us)))


def syn_flood_alerts(packets: DataFrame, count: int = 10, seconds: float = 2.0,
                     sid: int = SYN_FLOOD_SID, action: str = SYN_FLOOD_ACTION,
                     bucket_seconds: int = 60, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flag a SYN when the SYN ``count`` places earlier from the same source is less than ``seconds`` older.

    Sources are ordered by (ts, packet_id). Only the last ``seconds`` matter,
    so rows are windowed per (source, time bucket) and each bucket also
    receives the final ``seconds`` of the previous bucket as read-only
    context. A flooding source is thus spread over many tasks, and the only
    shuffle is the one that groups (source, bucket); copies of a packet fall
    in the same group and are removed there.
    """
    span_us = int(bucket_seconds * 1_000_000)
    window_us = int(seconds * 1_000_000)
    syn = syn_packets(packets).select("packet_id", "ts", "src_ip", *keep)
    t = _micros(F.col("ts"))
    rows = (with_context_buckets(syn, t, span_us, window_us).repartition("src_ip", "_b")
            .dropDuplicates(["src_ip", "_b", "packet_id"]))
    w = Window.partitionBy("src_ip", "_b").orderBy("ts", "packet_id")
    earlier = F.lag("ts", count).over(w)
    flagged = (~F.col("_ctx")) & earlier.isNotNull() & (
        F.timestamp_diff("MICROSECOND", earlier, F.col("ts")) < window_us)
    out = rows.withColumn("_flag", flagged).where("_flag")
    return out.select("packet_id", "ts", "src_ip", F.lit(sid).cast("int").alias("sid"),
                      F.lit(action).alias("action"), *keep)


def content_alerts(packets: DataFrame, rules: DataFrame, keep: tuple[str, ...] = (), dedup: bool = True) -> DataFrame:
    """One alert per (packet, content rule) whose signature is a literal substring of the payload.

    Protocol must be equal, the rule's port equal or NULL, and ``nocase``
    ignores the case of ASCII letters only. The rule table is broadcast after
    a size check; copies of a packet are removed from the (small) alert set.
    """
    r = broadcast_if_small(rules.select("sid", "action", F.col("protocol").alias("_r_protocol"),
                                        F.col("dst_port").alias("_r_port"), "content", "nocase"))
    p = packets.where(F.col("payload").isNotNull()).select(
        "packet_id", "ts", "src_ip", "protocol", "dst_port", "payload", *keep)
    match = F.when(F.col("nocase"), ascii_lower("payload").contains(ascii_lower("content"))) \
             .otherwise(F.col("payload").contains(F.col("content")))
    cond = ((p["protocol"] == r["_r_protocol"]) & (r["_r_port"].isNull() | (p["dst_port"] == r["_r_port"]))
            & match)
    alerts = p.join(r, cond, "inner").select("packet_id", "ts", "src_ip", "sid", "action", *keep)
    return alerts.dropDuplicates(["packet_id", "sid"]) if dedup else alerts


def all_alerts(syn_alerts: DataFrame, content: DataFrame) -> DataFrame:
    """Both rule families in one alert set."""
    return syn_alerts.unionByName(content)


def packet_verdicts(packets: DataFrame, alerts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(packet_id, verdict, sid): the lowest-sid alert's action, or 'pass' with NULL sid.

    Packets and alerts are combined in one aggregation by packet_id, which
    also removes copies; no join is needed.
    """
    ids = packets.select("packet_id", F.lit(None).cast("int").alias("sid"),
                         F.lit(None).cast("string").alias("action"), *keep)
    nulls = [F.lit(None).cast(packets.schema[c].dataType).alias(c) for c in keep]
    al = alerts.select("packet_id", "sid", "action", *nulls)
    best = F.min(F.when(F.col("sid").isNotNull(), F.struct("sid", "action")))
    agg = ids.unionByName(al).groupBy("packet_id").agg(best.alias("_w"), *[F.max(c).alias(c) for c in keep])
    return agg.select("packet_id", F.coalesce(F.col("_w.action"), F.lit("pass")).alias("verdict"),
                      F.col("_w.sid").alias("sid"), *keep)


RULE_FIELDS = ["group_name", "protocol", "port_min", "port_max", "remote_cidr"]


def host_allow_rules(host_groups: DataFrame, group_rules: DataFrame) -> DataFrame:
    """(host_ip, rule_count, rules): every rule of every group of each host, sorted, NULL first."""
    hg = host_groups.select("host_ip", "group_name").dropDuplicates()
    gr = group_rules.select(*RULE_FIELDS).dropDuplicates()
    j = hg.join(gr, "group_name", "left")
    rule = F.when(F.col("protocol").isNotNull(), F.struct(*[F.col(c) for c in RULE_FIELDS]))
    out = j.groupBy("host_ip").agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    return out.select("host_ip", F.size("rules").cast("int").alias("rule_count"), "rules")


def audit_status(packets: DataFrame, host_groups: DataFrame, group_rules: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per packet_id: 'unbound' (no group on the destination), 'allowed' (a rule of one of
    its groups matches) or 'unmatched'; also src_ip, protocol, dst_port and ``keep``.

    The host and rule tables are small and fixed, so both are broadcast after
    a size check and matched with hash joins on (destination, protocol) plus
    range conditions on port and source address. The aggregation by
    packet_id both removes copies and folds several matching rules into one.
    """
    hosts = broadcast_if_small(host_groups.select(F.col("host_ip").alias("_host")).distinct())
    first, last = cidr_bounds(F.col("remote_cidr"))
    rules_by_host = broadcast_if_small(
        host_groups.select("host_ip", "group_name").dropDuplicates()
        .join(group_rules.select(*RULE_FIELDS).dropDuplicates(), "group_name", "inner")
        .select(F.col("host_ip").alias("_r_host"), F.col("protocol").alias("_r_protocol"),
                F.col("port_min").alias("_r_min"), F.col("port_max").alias("_r_max"),
                F.col("remote_cidr").alias("_r_cidr"), first.alias("_r_first"), last.alias("_r_last")))
    p = packets.select("packet_id", "dst_ip", "src_ip", "protocol", "dst_port", *keep) \
               .withColumn("_src", ipv4_to_long("src_ip"))
    known = p.join(hosts, p["dst_ip"] == hosts["_host"], "left")
    r = rules_by_host
    any_port = r["_r_min"].isNull() & r["_r_max"].isNull()
    port_ok = any_port | (F.col("dst_port").isNotNull() & (r["_r_min"] <= F.col("dst_port"))
                          & (F.col("dst_port") <= r["_r_max"]))
    cidr_ok = r["_r_cidr"].isNull() | in_range(F.col("_src"), r["_r_first"], r["_r_last"])
    cond = (known["dst_ip"] == r["_r_host"]) & (known["protocol"] == r["_r_protocol"]) & port_ok & cidr_ok
    matched = known.join(r, cond, "left")
    per_packet = matched.groupBy("packet_id").agg(
        F.max("dst_ip").alias("dst_ip"), F.max(F.col("_host").isNotNull()).alias("_bound"),
        F.max(F.col("_r_host").isNotNull()).alias("_allowed"),
        *[F.max(c).alias(c) for c in ("src_ip", "protocol", "dst_port", *keep)])
    status = (F.when(~F.col("_bound"), F.lit("unbound")).when(F.col("_allowed"), F.lit("allowed"))
              .otherwise(F.lit("unmatched")))
    return per_packet.select("packet_id", "dst_ip", status.alias("status"), "src_ip", "protocol", "dst_port", *keep)


def audit_rows(packets: DataFrame, host_groups: DataFrame, group_rules: DataFrame) -> DataFrame:
    """Per packet row (no aggregation, so it also runs on streams): (packet_id, dst_ip, status).

    Each destination's sorted rule list is broadcast after a size check and
    tested with ``exists``.
    """
    parsed = F.transform("rules", lambda r: F.struct(
        r["protocol"].alias("protocol"), r["port_min"].alias("port_min"), r["port_max"].alias("port_max"),
        r["remote_cidr"].alias("remote_cidr"), cidr_bounds(r["remote_cidr"])[0].alias("first"),
        cidr_bounds(r["remote_cidr"])[1].alias("last")))
    hosts = broadcast_if_small(host_allow_rules(host_groups, group_rules)
                               .select(F.col("host_ip").alias("_host"), parsed.alias("_rules")))
    p = packets.select("packet_id", "dst_ip", "src_ip", "protocol", "dst_port") \
               .withColumn("_src", ipv4_to_long("src_ip"))
    j = p.join(hosts, p["dst_ip"] == hosts["_host"], "left")

    def allows(r: Column) -> Column:
        any_port = r["port_min"].isNull() & r["port_max"].isNull()
        port_ok = any_port | (F.col("dst_port").isNotNull() & (r["port_min"] <= F.col("dst_port"))
                              & (F.col("dst_port") <= r["port_max"]))
        cidr_ok = r["remote_cidr"].isNull() | in_range(F.col("_src"), r["first"], r["last"])
        return F.coalesce((r["protocol"] == F.col("protocol")) & port_ok & cidr_ok, F.lit(False))

    status = (F.when(F.col("_host").isNull(), F.lit("unbound"))
              .when(F.coalesce(F.exists("_rules", allows), F.lit(False)), F.lit("allowed"))
              .otherwise(F.lit("unmatched")))
    return j.select("packet_id", "dst_ip", status.alias("status"))


def security_group_audit(packets: DataFrame, host_groups: DataFrame, group_rules: DataFrame) -> DataFrame:
    """(packet_id, dst_ip, status), one row per packet_id."""
    return audit_status(packets, host_groups, group_rules).select("packet_id", "dst_ip", "status")


def flood_sources_breaking_rules(packets: DataFrame, host_groups: DataFrame, group_rules: DataFrame) -> DataFrame:
    """(rank, src_ip, alert_count): sources by their SYN flood alerts on packets that no security group rule allows.

    All SYNs count towards a source's flood, but only packets that raised an
    alert are audited. Ranks are numbered over range partitions, so no task sees
    all sources.
    """
    alerts = syn_flood_alerts(packets, keep=("dst_ip", "protocol", "dst_port"))
    broken = audit_status(alerts, host_groups, group_rules).where(F.col("status") == "unmatched")
    counts = broken.groupBy("src_ip").agg(F.count(F.lit(1)).alias("alert_count"))
    ranked = numbered(counts, [F.desc("alert_count"), F.asc("src_ip")], "place")
    return ranked.select((F.col("place") + 1).cast("int").alias("rank"), "src_ip", "alert_count")


ANY_SOURCE = -1  # stands for the prefix length of rules without a source block


def rule_usage(packets: DataFrame, host_groups: DataFrame, group_rules: DataFrame) -> DataFrame:
    """Every rule with the number of packets it admits (``packet_count``) and the time of the last one (``last_used``).

    Rules are looked up by address prefixes: a source address is cut to each
    prefix length that occurs among the rules, so that block and address meet in
    an equality join, however many rules there are. Packets that rules can't tell
    apart are summed up before.
    """
    first, _ = cidr_bounds(F.col("remote_cidr"))
    rules = group_rules.select(*RULE_FIELDS).dropDuplicates()
    indexed = rules.withColumns({
        "length": F.when(F.col("remote_cidr").isNull(), ANY_SOURCE).otherwise(cidr_prefix("remote_cidr")),
        "prefix": F.when(F.col("remote_cidr").isNull(), F.lit(0).cast("long")).otherwise(first)})
    lengths = sorted(r[0] for r in indexed.where(F.col("length") >= 0).select("length").distinct().collect())  # at most 33
    hosts = host_groups.select(F.col("host_ip").alias("dst_ip"), "group_name").dropDuplicates()

    alike = (packets.select("packet_id", "ts", "dst_ip", "protocol", "dst_port", "src_ip").dropDuplicates(["packet_id"])
             .groupBy("dst_ip", "protocol", "dst_port", "src_ip").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last")))
    source = ipv4_to_long("src_ip")
    key = lambda length, prefix: F.struct(F.lit(length).alias("length"), prefix.cast("long").alias("prefix"))
    keys = F.array(key(ANY_SOURCE, F.lit(0)), *[key(n, source - source % (1 << (32 - n))) for n in lengths])
    cut = alike.select("dst_ip", "protocol", "dst_port", "n", "last", F.inline(keys))
    port = F.col("dst_port")
    open_port = (F.col("port_min").isNull() & F.col("port_max").isNull()) | port.between(F.col("port_min"), F.col("port_max"))
    admitted = cut.join(hosts.join(indexed, "group_name"), ["dst_ip", "protocol", "length", "prefix"]).where(open_port)
    used = admitted.select(*RULE_FIELDS, "n", "last").unionByName(rules.select("*", F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp_ntz").alias("last")))
    return used.groupBy(*RULE_FIELDS).agg(F.sum("n").alias("packet_count"), F.max("last").alias("last_used"))


def firewall_report(packets: DataFrame, content_rules: DataFrame, host_groups: DataFrame, group_rules: DataFrame, vm_macs: DataFrame) -> DataFrame:
    """(resource_id, flood_alerts, content_alerts, unmatched_packets) of the VMs that such packets were delivered to.

    Packets are tied to VMs by the interface address they were delivered to,
    since tenants reuse IP addresses. Counts are summed per address first.
    """
    kinds = {
        "flood_alerts": syn_flood_alerts(packets, keep=("dst_mac",)),
        "content_alerts": content_alerts(packets, content_rules, keep=("dst_mac",)),
        "unmatched_packets": audit_status(packets, host_groups, group_rules, keep=("dst_mac",)).where(F.col("status") == "unmatched")}
    found = reduce(DataFrame.unionByName, [rows.select(F.lower("dst_mac").alias("mac"), F.lit(kind).alias("kind")) for kind, rows in kinds.items()])
    per_mac = found.groupBy("mac").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
    owners = vm_macs.select(F.lower("mac").alias("mac"), "resource_id").dropDuplicates()
    return per_mac.join(owners, "mac").groupBy("resource_id").agg(*[F.sum(kind).alias(kind) for kind in kinds])


def unmatched_summary(packets: DataFrame, host_groups: DataFrame, group_rules: DataFrame) -> DataFrame:
    """Packets no rule allows, per (dst_ip, protocol, dst_port): count and distinct sources."""
    a = audit_status(packets, host_groups, group_rules).where(F.col("status") == "unmatched")
    return (a.groupBy("dst_ip", "protocol", "dst_port")
            .agg(F.count(F.lit(1)).alias("packet_count"),
                 F.count_distinct("src_ip").alias("distinct_sources")))


def flood_targets(syn_alerts_with_dst: DataFrame) -> DataFrame:
    """Per destination of SYN flood alerts: alert count, distinct sources, first and last alert."""
    return (syn_alerts_with_dst.groupBy("dst_ip")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.count_distinct("src_ip").alias("distinct_sources"),
                 F.min("ts").alias("first_alert"), F.max("ts").alias("last_alert")))


def verdict_summary(verdicts_with_dst: DataFrame) -> DataFrame:
    """Per destination: packets dropped, rejected and passed."""
    v = F.col("verdict")
    return (verdicts_with_dst.groupBy("dst_ip")
            .agg(F.count_if(v == "drop").alias("drop_count"), F.count_if(v == "reject").alias("reject_count"),
                 F.count_if(v == "pass").alias("pass_count")))


def alert_summary_hourly(alerts: DataFrame) -> DataFrame:
    """Alerts per hour and rule with the number of distinct sources."""
    return (alerts.groupBy(floor_to("ts", "1 hour").alias("hour_start"), "sid")
            .agg(F.max("action").alias("action"), F.count(F.lit(1)).alias("alert_count"),
                 F.count_distinct("src_ip").alias("distinct_sources")))


def top_alert_sources(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k sources with the most alert rows, ties by address."""
    counts = alerts.groupBy("src_ip").agg(F.count(F.lit(1)).alias("alert_count"))
    return top_k(counts, [F.col("alert_count").desc(), F.col("src_ip").asc()], k) \
        .select("rank", "src_ip", "alert_count")


def syn_counts_per_minute(packets: DataFrame) -> DataFrame:
    """SYN packets per source and minute; copies of a packet count once."""
    return (syn_packets(packets).groupBy("src_ip", floor_to("ts", "1 minute").alias("minute_start"))
            .agg(F.count_distinct("packet_id").alias("syn_count")))


def distinct_sources_per_host(packets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sources (HyperLogLog++) and exact distinct packets per destination and hour."""
    return (packets.groupBy("dst_ip", floor_to("ts", "1 hour").alias("hour_start"))
            .agg(F.approx_count_distinct("src_ip", rsd).cast("double").alias("estimated_sources"),
                 F.count_distinct("packet_id").alias("packet_count")))


def flood_episodes(syn_alerts: DataFrame, gap: dt.timedelta = dt.timedelta(seconds=60),
                   bucket: str = "1 minute") -> DataFrame:
    """Group each source's alerts into episodes separated by more than ``gap`` of quiet.

    Each alert learns its predecessor and its position within the source
    from time buckets (see ``with_sequence``); episode starts are then few
    enough to be ordered per source, and an episode ends just before the
    next one starts.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)
    seq = with_sequence(syn_alerts.select("src_ip", "ts", "packet_id"), ["src_ip"], ["ts", "packet_id"], [],
                        floor_to("ts", bucket))
    is_start = F.col("prev_ts").isNull() | (F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts")) > gap_us)
    starts = seq.where(is_start).select("src_ip", "ts", "seq", "prev_ts")
    totals = syn_alerts.groupBy("src_ip").agg(F.max("ts").alias("_last_ts"), F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("src_ip").orderBy("seq")
    nxt_seq, nxt_prev = F.lead("seq").over(w), F.lead("prev_ts").over(w)
    eps = starts.select("src_ip", F.col("ts").alias("episode_start"), "seq",
                        nxt_seq.alias("_next_seq"), nxt_prev.alias("_next_prev")).join(totals, "src_ip")
    return eps.select(
        "src_ip", "episode_start",
        F.coalesce("_next_prev", "_last_ts").alias("episode_end"),
        (F.coalesce(F.col("_next_seq"), F.col("_total") + 1) - F.col("seq")).cast("long").alias("alert_count"))

"""Jobs over the packet log: rule alerts, verdicts, security-group audit and traffic summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import TimeLike
from fleetlens.operators import impact, rules, traffic
from fleetlens.operators.inventory import vm_ids_dedup
from fleetlens.plans.defaults import AS_OF, TOP_K
from fleetlens.session import checkpoint
from fleetlens.sources.tables import Tables


def _alerts(t: Tables, dedup: bool = True) -> DataFrame:
    """Both rule families; ``dedup=False`` leaves copies of content alerts for callers that aggregate by packet."""
    return rules.all_alerts(rules.syn_flood_alerts(t.packets),
                            rules.content_alerts(t.packets, t.content_rules, dedup=dedup))


def syn_flood_alerts(spark: SparkSession, root: str) -> DataFrame:
    """SYN flood rule alerts (sid 5000000, drop)."""
    return rules.syn_flood_alerts(Tables(spark, root).packets)


def content_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Payload signature alerts, one per packet and matching rule."""
    t = Tables(spark, root)
    return rules.content_alerts(t.packets, t.content_rules)


def packet_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per packet: drop, reject or pass."""
    t = Tables(spark, root)
    return rules.packet_verdicts(t.packets, _alerts(t, dedup=False))


def verdict_summary_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Dropped, rejected and passed packets per destination."""
    t = Tables(spark, root)
    return rules.verdict_summary(rules.packet_verdicts(t.packets, _alerts(t, dedup=False), keep=("dst_ip",)))


def flood_targets(spark: SparkSession, root: str) -> DataFrame:
    """Destinations of SYN flood traffic."""
    return rules.flood_targets(rules.syn_flood_alerts(Tables(spark, root).packets, keep=("dst_ip",)))


def security_group_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status of each packet against its destination's security groups."""
    t = Tables(spark, root)
    return rules.security_group_audit(t.packets, t.host_groups, t.group_rules)


def unmatched_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Traffic no security group allows, per destination, protocol and port."""
    t = Tables(spark, root)
    return rules.unmatched_summary(t.packets, t.host_groups, t.group_rules)


def host_allow_rules(spark: SparkSession, root: str) -> DataFrame:
    """Effective sorted ingress allow list per server."""
    t = Tables(spark, root)
    return rules.host_allow_rules(t.host_groups, t.group_rules)


def alert_summary_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per hour and rule with distinct sources."""
    return rules.alert_summary_hourly(_alerts(Tables(spark, root)))


def top_alert_sources(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k sources with the most alerts."""
    return rules.top_alert_sources(_alerts(Tables(spark, root)), k)


def packet_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per captured packet."""
    return Tables(spark, root).packets.dropDuplicates(["packet_id"])


def syn_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """SYN packets per source and minute."""
    return rules.syn_counts_per_minute(Tables(spark, root).packets)


def approx_distinct_sources_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sources per destination and hour."""
    return rules.distinct_sources_per_host(Tables(spark, root).packets)


def flood_source_episodes(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(seconds=60)) -> DataFrame:
    """SYN flood alerts grouped into attack episodes per source."""
    return rules.flood_episodes(rules.syn_flood_alerts(Tables(spark, root).packets), gap)


def flood_source_rules_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Sources ranked by the SYN flood alerts at VMs' ports that also break the security group rules."""
    t = Tables(spark, root)
    return rules.flood_sources_breaking_rules(t.port_packets, t.host_groups, t.group_rules)


def allow_rule_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many packets each security group rule admits, and when it last did; unused rules included."""
    t = Tables(spark, root)
    return rules.rule_usage(t.packets, t.host_groups, t.group_rules)


def vm_firewall_report(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Per known VM, the alerts and unmatched packets at its interfaces, beside its degree in the traffic graph."""
    t = Tables(spark, root)
    found = rules.firewall_report(t.port_packets, t.content_rules, t.host_groups, t.group_rules, t.vm_macs)
    degrees = traffic.traffic_degree(traffic.vm_edges(t.flow_samples, t.vm_macs, t.vm_ids, as_of))
    counts = ["flood_alerts", "content_alerts", "unmatched_packets", "out_degree", "in_degree"]
    rows = vm_ids_dedup(t.vm_ids).join(found, "resource_id", "left").join(degrees, "id", "left")
    return rows.select("resource_id", "id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def flood_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """SYN floods against each VM, with its CPU load in the hours before and after their start."""
    t = Tables(spark, root)
    alerts = rules.syn_flood_alerts(t.port_packets, keep=("dst_mac",))
    attacks = checkpoint(impact.attacks_on_vms(alerts, traffic.mac_id_map(t.vm_macs, t.vm_ids)))
    return impact.load_around(attacks, t.meter_samples)


def attack_exposure_trace(spark: SparkSession, root: str) -> DataFrame:
    """VMs hit by content alerts, and all that later traffic from exposed VMs led to."""
    t = Tables(spark, root)
    hits = rules.content_alerts(t.port_packets, t.content_rules, keep=("dst_mac",), dedup=False)
    return impact.exposure(hits.select(F.lower("dst_mac").alias("mac"), "ts"), t.flow_samples, traffic.mac_id_map(t.vm_macs, t.vm_ids))

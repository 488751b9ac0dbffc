"""Flow operators: interface-pair bandwidth, MAC resolution and the directed VM traffic edges.

Edge weights are sums of per-interface-pair means: flows are averaged per
ordered MAC pair first, the pairs are resolved to vertex ids, and pair means
landing on the same vertex pair are added. Averaging the samples of a VM
pair directly gives a different (wrong) number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.addresses import mac_is_valid, mac_to_long
from fleetlens.functions.timeutil import TimeLike, floor_to, trailing_bounds, in_closed_range
from fleetlens.operators.inventory import vm_ids_dedup, vm_macs_dedup

TWO_HOURS = dt.timedelta(hours=2)
LINK_TYPE = "vm_comm"


def normalise_macs(flows: DataFrame) -> DataFrame:
    """Lower-case both interface addresses; everything else unchanged."""
    return flows.withColumn("src_mac", F.lower("src_mac")).withColumn("dst_mac", F.lower("dst_mac"))


def validate_flows(flows: DataFrame) -> DataFrame:
    """Lower-cased addresses plus ``problem``: 'malformed_src_mac', else 'malformed_dst_mac', else NULL."""
    rows = normalise_macs(flows)
    problem = (F.when(~mac_is_valid("src_mac"), F.lit("malformed_src_mac"))
               .when(~mac_is_valid("dst_mac"), F.lit("malformed_dst_mac")))
    return rows.select("src_mac", "dst_mac", "bandwidth", "timestamp", "switch_id", problem.alias("problem"))


def distinct_macs(flows: DataFrame) -> DataFrame:
    """Every distinct address text of either column, exactly as written, with its 48-bit value."""
    ends = flows.select(F.explode(F.array("src_mac", "dst_mac")).alias("mac")).distinct()
    return ends.select("mac", mac_to_long("mac").alias("mac_value"))


def mac_id_map(vm_macs: DataFrame, vm_ids: DataFrame) -> DataFrame:
    """(mac, resource_id, id): known interfaces, lower-cased, with their VM's vertex id."""
    return vm_macs_dedup(vm_macs).join(vm_ids_dedup(vm_ids), "resource_id", "inner").select("mac", "resource_id", "id")


def pair_means(flows: DataFrame, group: list[Column] | None = None) -> DataFrame:
    """Mean bandwidth per ordered lower-cased address pair (NULL as 0.0, every row counted)."""
    keys = [*(group or []), F.lower("src_mac").alias("src_mac"), F.lower("dst_mac").alias("dst_mac")]
    return flows.groupBy(*keys).agg(
        F.avg(F.coalesce("bandwidth", F.lit(0.0))).alias("bandwidth"),
        F.count(F.lit(1)).alias("sample_count"))


def mac_pair_bandwidth(flows: DataFrame, as_of: TimeLike, duration: dt.timedelta = TWO_HOURS) -> DataFrame:
    """(src_mac, dst_mac, bandwidth, sample_count) over [as_of - duration, as_of]."""
    start, end = trailing_bounds(as_of, duration)
    return pair_means(flows.where(in_closed_range("timestamp", start, end)))


def _resolve(pairs: DataFrame, ids: DataFrame, side: str) -> DataFrame:
    """Add ``side`` (src or dst): the mapped vertex id, else -1 - the address value, else NULL."""
    m = ids.select(F.col("mac").alias(f"{side}_mac"), F.col("id").alias(f"_{side}_id"))
    joined = pairs.join(m, f"{side}_mac", "left")
    return joined.withColumn(side, F.coalesce(F.col(f"_{side}_id"), F.lit(-1) - mac_to_long(f"{side}_mac"))) \
                 .drop(f"_{side}_id")


def resolve_pairs(pairs: DataFrame, ids: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Vertex-id edges from pair means: resolve both ends, drop unresolvable pairs, add the means."""
    resolved = _resolve(_resolve(pairs, ids, "src"), ids, "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return (resolved.groupBy(*(group or []), "src", "dst")
            .agg(F.sum("bandwidth").alias("bandwidth")))


def vm_edges(flows: DataFrame, vm_macs: DataFrame, vm_ids: DataFrame, as_of: TimeLike,
             duration: dt.timedelta = TWO_HOURS) -> DataFrame:
    """Directed VM traffic edges (src, dst, bandwidth, link_type) over the window before as_of."""
    pairs = mac_pair_bandwidth(flows, as_of, duration).drop("sample_count")
    return label_edges(resolve_pairs(pairs, mac_id_map(vm_macs, vm_ids)))


def label_edges(edges: DataFrame, link_type: str = LINK_TYPE) -> DataFrame:
    """Add the constant edge type."""
    return edges.withColumn("link_type", F.lit(link_type))


def hourly_edges(flows: DataFrame, vm_macs: DataFrame, vm_ids: DataFrame) -> DataFrame:
    """(hour_start, src, dst, bandwidth): the edges built per clock hour over the whole history."""
    pairs = pair_means(flows, [floor_to("timestamp", "1 hour").alias("hour_start")]).drop("sample_count")
    return resolve_pairs(pairs, mac_id_map(vm_macs, vm_ids), ["hour_start"])


def unresolved_macs(flows: DataFrame, vm_macs: DataFrame, vm_ids: DataFrame) -> DataFrame:
    """Lower-cased addresses the inventory does not know, 'outside' or 'malformed', with their row counts."""
    ends = flows.select(F.explode(F.array(F.lower("src_mac"), F.lower("dst_mac"))).alias("mac"))
    counts = ends.groupBy("mac").agg(F.count(F.lit(1)).alias("sample_count"))
    unknown = counts.join(mac_id_map(vm_macs, vm_ids).select("mac"), "mac", "left_anti")
    kind = F.when(mac_to_long("mac").isNotNull(), F.lit("outside")).otherwise(F.lit("malformed"))
    return unknown.select("mac", kind.alias("kind"), "sample_count")


def traffic_degree(edges: DataFrame) -> DataFrame:
    """Per vertex: out/in edge counts and bandwidth sums (self-loops count both ways)."""
    out = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                       F.col("bandwidth").alias("ob"), F.lit(0.0).alias("ib"))
    inn = edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                       F.lit(0.0).alias("ob"), F.col("bandwidth").alias("ib"))
    return (out.unionByName(inn).groupBy("id")
            .agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"),
                 F.sum("ob").alias("out_bandwidth"), F.sum("ib").alias("in_bandwidth")))


def external_traffic(edges: DataFrame) -> DataFrame:
    """Per inventory vertex: bandwidth to and from outside hosts (negative ids) and distinct outside peers."""
    to_out = edges.where((F.col("src") >= 0) & (F.col("dst") < 0)).select(
        F.col("src").alias("id"), F.col("dst").alias("peer"), F.col("bandwidth").alias("t"), F.lit(0.0).alias("f"))
    from_out = edges.where((F.col("src") < 0) & (F.col("dst") >= 0)).select(
        F.col("dst").alias("id"), F.col("src").alias("peer"), F.lit(0.0).alias("t"), F.col("bandwidth").alias("f"))
    return (to_out.unionByName(from_out).groupBy("id")
            .agg(F.sum("t").alias("to_outside"), F.sum("f").alias("from_outside"),
                 F.count_distinct("peer").alias("outside_peers")))


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs a < b with edges both ways, and the bandwidth each way.

    Each edge is keyed by its unordered pair and the two directions are
    combined in one aggregation, so no self-join is needed.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    up = F.when(F.col("src") < F.col("dst"), F.col("bandwidth"))
    down = F.when(F.col("src") > F.col("dst"), F.col("bandwidth"))
    return (e.groupBy(low.alias("low_id"), high.alias("high_id"))
            .agg(F.max(up).alias("bandwidth_up"), F.max(down).alias("bandwidth_down"),
                 F.count(up).alias("_u"), F.count(down).alias("_d"))
            .where((F.col("_u") > 0) & (F.col("_d") > 0)).drop("_u", "_d"))


def edge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Edges added, removed or kept between two edge sets, with the bandwidth in each."""
    b = before.select("src", "dst", F.col("bandwidth").alias("bandwidth_before"), F.lit(True).alias("_b"))
    a = after.select("src", "dst", F.col("bandwidth").alias("bandwidth_after"), F.lit(True).alias("_a"))
    j = b.join(a, ["src", "dst"], "full_outer")
    change = (F.when(F.col("_b").isNull(), F.lit("added")).when(F.col("_a").isNull(), F.lit("removed"))
              .otherwise(F.lit("kept")))
    return j.select("src", "dst", "bandwidth_before", "bandwidth_after", change.alias("change"))


def better_hosts(edges: DataFrame, vm_ids: DataFrame, vm_info: DataFrame) -> DataFrame:
    """(id, hostname, best_host, own_bandwidth, best_bandwidth): VMs that exchange more traffic with another host than with their own.

    ``vm_info`` has one row per VM. Host names are compared without blanks
    around them and in lower case. Of equally good hosts the first by name is
    taken. Traffic of a VM with itself, and with unknown hosts, doesn't count.
    """
    hosts = (vm_ids.select("resource_id", "id").dropDuplicates(["resource_id"]).join(vm_info, "resource_id")
             .select("id", F.lower(F.trim("hostname")).alias("hostname")).where(F.col("hostname").isNotNull()))
    inner = edges.where((F.col("src") >= 0) & (F.col("dst") >= 0) & (F.col("src") != F.col("dst")))
    ends = inner.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other"), "bandwidth"),
                                         F.struct(F.col("dst").alias("id"), F.col("src").alias("other"), "bandwidth"))))
    shared = (ends.join(hosts.select(F.col("id").alias("other"), F.col("hostname").alias("host")), "other")
              .groupBy("id", "host").agg(F.sum("bandwidth").alias("bandwidth")).join(hosts, "id"))
    own = F.col("host") == F.col("hostname")
    best = shared.groupBy("id", "hostname").agg(
        F.coalesce(F.sum(F.when(own, F.col("bandwidth"))), F.lit(0.0)).alias("own_bandwidth"),
        F.min(F.when(~own, F.struct((-F.col("bandwidth")).alias("less"), "host"))).alias("best"))
    return (best.select("id", "hostname", F.col("best.host").alias("best_host"), "own_bandwidth", (-F.col("best.less")).alias("best_bandwidth"))
            .where(F.col("best_bandwidth") > F.col("own_bandwidth")))


def attribute_pairs(edges: DataFrame, vm_ids: DataFrame, info: DataFrame, attribute: str,
                    src_name: str, dst_name: str, group: tuple[str, ...] = ()) -> DataFrame:
    """Edge counts and bandwidth per (attribute of src, attribute of dst); NULL for unknown ends.

    ``group`` adds leading grouping columns of the edges (such as hour_start).
    """
    attr = vm_ids_dedup(vm_ids).join(info.select("resource_id", attribute), "resource_id", "inner") \
                               .select("id", attribute).dropDuplicates(["id"])
    s = attr.select(F.col("id").alias("src"), F.col(attribute).alias(src_name))
    d = attr.select(F.col("id").alias("dst"), F.col(attribute).alias(dst_name))
    return (edges.join(s, "src", "left").join(d, "dst", "left")
            .groupBy(*group, src_name, dst_name)
            .agg(F.count(F.lit(1)).alias("edge_count"), F.sum("bandwidth").alias("total_bandwidth")))


def distinct_peers(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct other addresses each lower-cased address shares a row with (HyperLogLog++)."""
    s, d = F.lower("src_mac"), F.lower("dst_mac")
    both = flows.select(F.explode(F.array(F.struct(s.alias("mac"), d.alias("peer")),
                                          F.struct(d.alias("mac"), s.alias("peer")))).alias("p")).select("p.*")
    other = F.when(F.col("peer") != F.col("mac"), F.col("peer"))
    return both.groupBy("mac").agg(F.approx_count_distinct(other, rsd).cast("double").alias("estimated_peers"))


def pair_percentiles(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 99th percentile, exact maximum and count of non-NULL bandwidth per address pair."""
    rows = flows.where(F.col("bandwidth").isNotNull())
    return (rows.groupBy(F.lower("src_mac").alias("src_mac"), F.lower("dst_mac").alias("dst_mac"))
            .agg(F.percentile_approx("bandwidth", 0.99, accuracy).alias("p99"),
                 F.max("bandwidth").alias("max_bandwidth"), F.count(F.lit(1)).alias("sample_count")))

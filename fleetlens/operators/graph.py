"""The VM traffic graph as two DataFrames, and per-target one-hop neighbourhoods.

vertices(id, resource_id, cpu_utilization, project, user_name, hostname)
edges(src, dst, bandwidth, link_type)

Targets are handled as rows, so one job answers for one VM or a whole
fleet; nothing is collected to the driver and the JSON documents are built
on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import TimeLike, in_closed_range, to_datetime, trailing_bounds
from fleetlens.operators.inventory import vm_ids_dedup, vm_info_dedup
from fleetlens.operators.meters import CPU_METER, meter_average
from fleetlens.session import checkpoint

TWO_HOURS = dt.timedelta(hours=2)
VERTEX_ATTRS = ["resource_id", "cpu_utilization", "project", "user_name", "hostname"]


def materialize(df: DataFrame) -> DataFrame:
    """Write a small, reused intermediate (edges, vertices) once to the checkpoint folder.

    The graph jobs read the edge and vertex sets many times; computing them
    once keeps each later plan small and the flow aggregation from running
    again in every branch, and a lost executor does not recompute them.
    """
    return checkpoint(df)


def attach_vm_info(averages: DataFrame, vm_info: DataFrame) -> DataFrame:
    """Inner join of per-VM averages with the de-duplicated inventory (exact ids)."""
    return averages.join(vm_info_dedup(vm_info), "resource_id", "inner")


def vm_vertices(samples: DataFrame, vm_info: DataFrame, vm_ids: DataFrame, as_of: TimeLike,
                duration: dt.timedelta = TWO_HOURS) -> DataFrame:
    """Attributed vertices: VMs with cpu_util samples in the window, an inventory row and an id."""
    start, end = trailing_bounds(as_of, duration)
    cpu = meter_average(samples, CPU_METER, start, end).select(
        "resource_id", F.col("avg_volume").alias("cpu_utilization"))
    enriched = attach_vm_info(cpu, vm_info)
    return enriched.join(vm_ids_dedup(vm_ids), "resource_id", "inner").select("id", *VERTEX_ATTRS)


def vertex_set(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """All graph vertices: the attributed ones plus every edge end without attributes (NULL attributes)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    return vertices.unionByName(missing, allowMissingColumns=True)


def target_table(spark: SparkSession, targets: DataFrame | str | list[str]) -> DataFrame:
    """Requested VMs as a table, whether given as one, as a resource id or as a list of them."""
    if isinstance(targets, DataFrame):
        return targets
    return spark.createDataFrame([(t,) for t in ([targets] if isinstance(targets, str) else targets)], "resource_id string")


def resolve_targets(targets: DataFrame, vm_ids: DataFrame) -> DataFrame:
    """(target_vm, target_id) for each distinct target text; target_id NULL when no VM has that id."""
    t = targets.select(F.col("resource_id").alias("target_vm")).distinct()
    ids = vm_ids_dedup(vm_ids).select(F.col("resource_id").alias("target_vm"), F.col("id").alias("target_id"))
    return t.join(ids, "target_vm", "left")


def unknown_targets(targets: DataFrame, vm_ids: DataFrame) -> DataFrame:
    """The requested ids that match no VM."""
    return resolve_targets(targets, vm_ids).where(F.col("target_id").isNull()).select("target_vm")


def known_targets(targets: DataFrame, vm_ids: DataFrame) -> DataFrame:
    return resolve_targets(targets, vm_ids).where(F.col("target_id").isNotNull())


def _both_orientations(edges: DataFrame) -> DataFrame:
    """(a, b) for every edge in both directions."""
    return edges.select(F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                          F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("e")
                        ).select("e.*")


def one_hop_neighbors(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """(target_vm, id): vertices one edge away from each resolved target, either direction.

    Edges are joined to the targets first, so only target-adjacent edges move.
    """
    t = targets.select("target_vm", "target_id")
    adj = _both_orientations(edges)
    return (adj.join(t, adj["a"] == t["target_id"], "inner")
            .select("target_vm", F.col("b").alias("id")).distinct())


def neighborhood_members(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Each target's own vertex together with its one-hop neighbours."""
    own = targets.select("target_vm", F.col("target_id").alias("id"))
    return own.unionByName(one_hop_neighbors(edges, targets)).distinct()


def neighborhood_vertices(members: DataFrame, vertices: DataFrame) -> DataFrame:
    """Members that are attributed vertices, with their attributes; the others drop out."""
    return members.join(vertices, "id", "inner").select("target_vm", "id", *VERTEX_ATTRS)


def _neighbours(edges: DataFrame) -> DataFrame:
    """Distinct undirected adjacency (a, b), a != b."""
    e = edges.where(F.col("src") != F.col("dst"))
    return (e.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(e.select(F.col("dst").alias("a"), F.col("src").alias("b"))).distinct())


def _links_of_targets(e: DataFrame, targets: DataFrame, adj: DataFrame) -> DataFrame:
    """(target_vm, source, target, bandwidth) for attributed edges ``e`` and targets (target_vm, _tid)."""
    out = ["target_vm", F.col("src").alias("source"), F.col("dst").alias("target"), "bandwidth"]
    # Edges touching the target (its self-loop once).
    by_src = e.join(targets, e["src"] == targets["_tid"]).select(*out)
    by_dst = e.where(F.col("src") != F.col("dst")).join(targets, e["dst"] == targets["_tid"]).select(*out)
    # A neighbour's self-loop: every target adjacent to it.
    loops = (e.where(F.col("src") == F.col("dst")).join(adj, e["src"] == adj["a"])
             .join(targets, F.col("b") == targets["_tid"]).select(*out))
    # Triangles: expand from the end of lower degree, keep targets adjacent to the other end too.
    deg = adj.groupBy("a").agg(F.count(F.lit(1)).alias("deg"))
    pairs = (e.where(F.col("src") != F.col("dst"))
             .join(deg.select(F.col("a").alias("src"), F.col("deg").alias("_ds")), "src")
             .join(deg.select(F.col("a").alias("dst"), F.col("deg").alias("_dd")), "dst"))
    low_first = F.col("_ds") <= F.col("_dd")
    pairs = pairs.select("src", "dst", "bandwidth",
                         F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("_pivot"),
                         F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("_other"))
    cand = (pairs.join(adj.select(F.col("a").alias("_pivot"), F.col("b").alias("_t")), "_pivot")
            .where(F.col("_t") != F.col("_other")))
    cand = cand.join(adj.select(F.col("a").alias("_other"), F.col("b").alias("_t")), ["_other", "_t"], "left_semi")
    tri = cand.join(targets, cand["_t"] == targets["_tid"]).select(*out)
    return by_src.unionByName(by_dst).unionByName(loops).unionByName(tri)


def neighborhood_links(targets: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per resolved target (target_vm, target_id): every edge whose two ends are attributed members of
    its neighbourhood (the target and its one-hop neighbours), i.e. the induced subgraph.

    An edge belongs to target t when it touches t, or when t is a common
    neighbour of both ends (a triangle, or a neighbour's self-loop).
    Triangles are listed from the end of lower degree and checked against
    the other end's neighbours, so a hub never pairs up its whole
    neighbour list.
    """
    attributed = vertices.select("id")
    e = (edges.select("src", "dst", "bandwidth")
         .join(attributed.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(attributed.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return _links_of_targets(e, targets.select("target_vm", F.col("target_id").alias("_tid")), _neighbours(edges))


def node_link_documents(targets: DataFrame, nvertices: DataFrame, nlinks: DataFrame) -> DataFrame:
    """(target_vm, document): compact JSON {"vms": [...], "links": [...]} per target.

    Arrays are sorted by id and by (source, target); empty sides are [] and
    NULL attributes are written as null.
    """
    vm = F.struct(F.col("id"), F.col("resource_id").alias("vmid"), "cpu_utilization", "project",
                  F.col("user_name").alias("user"), "hostname")
    vms = nvertices.groupBy("target_vm").agg(F.sort_array(F.collect_list(vm)).alias("vms"))
    link = F.struct("source", "target", "bandwidth")
    links = nlinks.groupBy("target_vm").agg(F.sort_array(F.collect_list(link)).alias("links"))
    empty_vms = F.array().cast("array<struct<id:bigint,vmid:string,cpu_utilization:double,project:string,"
                               "user:string,hostname:string>>")
    empty_links = F.array().cast("array<struct<source:bigint,target:bigint,bandwidth:double>>")
    doc = F.struct(F.coalesce("vms", empty_vms).alias("vms"), F.coalesce("links", empty_links).alias("links"))
    return (targets.select("target_vm").join(vms, "target_vm", "left").join(links, "target_vm", "left")
            .select("target_vm", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document")))


def connection_graph(samples: DataFrame, flows: DataFrame, vm_info: DataFrame, vm_ids: DataFrame,
                     vm_macs: DataFrame, targets: DataFrame, as_of: TimeLike | None = None,
                     targeted: bool = False) -> DataFrame:
    """One-hop traffic graph document of every requested VM that has an id.

    ``targeted`` is for a request of some VMs: it reads only the flows and
    samples of their neighbourhoods. Otherwise the whole edge and vertex sets
    are built once and every neighbourhood is cut from them, which suits a run
    over the fleet. Without ``as_of`` it ends now, at the same moment for
    flows and samples.
    """
    as_of = to_datetime(as_of)
    resolved = known_targets(targets, vm_ids)
    if targeted:
        return _targeted_graph(samples, flows, vm_info, vm_ids, vm_macs, resolved, as_of)
    from fleetlens.operators.traffic import vm_edges
    edges = materialize(vm_edges(flows, vm_macs, vm_ids, as_of))
    vertices = materialize(vm_vertices(samples, vm_info, vm_ids, as_of))
    members = neighborhood_members(edges, resolved)
    return node_link_documents(resolved, neighborhood_vertices(members, vertices),
                               neighborhood_links(resolved, vertices, edges))


def _targeted_graph(samples: DataFrame, flows: DataFrame, vm_info: DataFrame, vm_ids: DataFrame,
                    vm_macs: DataFrame, resolved: DataFrame, as_of: TimeLike) -> DataFrame:
    """Documents for a few targets from their neighbourhoods' flows and samples only.

    1. Flows of the window touching a target interface give the edges at
       the targets, hence the members (targets and their neighbours).
    2. Flows between two member interfaces give every edge among members,
       complete, since all interface pairs of a VM pair are among them.
    3. Only the members' cpu_util samples are averaged.
    The interface and VM sets are semi-join filters; adaptive execution
    broadcasts them when their measured size is small and shuffles otherwise.
    """
    from fleetlens.operators.traffic import mac_id_map, pair_means, resolve_pairs
    start, end = trailing_bounds(as_of, TWO_HOURS)
    ids = mac_id_map(vm_macs, vm_ids)
    target_macs = ids.join(resolved.select(F.col("target_id").alias("id")), "id", "left_semi").select("mac")
    # Interface filters come before the pair means: a kept pair keeps all of its rows.
    window = flows.where(in_closed_range("timestamp", start, end)).select(
        F.lower("src_mac").alias("src_mac"), F.lower("dst_mac").alias("dst_mac"), "bandwidth")
    t_src, t_dst = target_macs.withColumnRenamed("mac", "src_mac"), target_macs.withColumnRenamed("mac", "dst_mac")
    from_targets = window.join(t_src, "src_mac", "left_semi")
    to_targets = window.join(t_src, "src_mac", "left_anti").join(t_dst, "dst_mac", "left_semi")
    at_targets = pair_means(from_targets.unionByName(to_targets)).drop("sample_count")
    incident = resolve_pairs(at_targets, ids)
    members = materialize(neighborhood_members(incident, resolved))
    member_ids = members.select("id").distinct()
    member_macs = ids.join(member_ids, "id", "left_semi").select("mac")
    member_vms = vm_ids_dedup(vm_ids).join(member_ids, "id", "left_semi").select("resource_id")
    among = (window.join(member_macs.withColumnRenamed("mac", "src_mac"), "src_mac", "left_semi")
             .join(member_macs.withColumnRenamed("mac", "dst_mac"), "dst_mac", "left_semi"))
    edges = materialize(resolve_pairs(pair_means(among).drop("sample_count"), ids))
    cpu = (meter_average(samples.join(member_vms, "resource_id", "left_semi"), CPU_METER, start, end)
           .select("resource_id", F.col("avg_volume").alias("cpu_utilization")))
    vertices = materialize(attach_vm_info(cpu, vm_info).join(vm_ids_dedup(vm_ids), "resource_id", "inner")
                           .select("id", *VERTEX_ATTRS))
    return node_link_documents(resolved, neighborhood_vertices(members, vertices),
                               neighborhood_links(resolved, vertices, edges))

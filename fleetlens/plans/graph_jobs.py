"""Jobs over flows and the VM traffic graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import TimeLike, in_closed_range, trailing_bounds
from fleetlens.operators import graph, impact, timelines, traffic
from fleetlens.operators.common import top_k
from fleetlens.operators.graph_algorithms import connected_components, k_hop, pagerank
from fleetlens.operators.inventory import vm_ids_dedup, vm_info_dedup
from fleetlens.plans.defaults import AS_OF, EARLIER_AS_OF, TOP_K
from fleetlens.session import checkpoint, work_path
from fleetlens.sources import sinks
from fleetlens.sources.tables import Tables


def _edges(t: Tables, as_of: TimeLike) -> DataFrame:
    return traffic.vm_edges(t.flow_samples, t.vm_macs, t.vm_ids, as_of)


def _vertices(t: Tables, as_of: TimeLike) -> DataFrame:
    return graph.vm_vertices(t.meter_samples, t.vm_info, t.vm_ids, as_of)


def _shared_edges(t: Tables, as_of: TimeLike) -> DataFrame:
    """Edges computed once for jobs that read them several times."""
    return graph.materialize(_edges(t, as_of))


def _shared_vertices(t: Tables, as_of: TimeLike) -> DataFrame:
    return graph.materialize(_vertices(t, as_of))


def all_vm_targets(t: Tables) -> DataFrame:
    """Every distinct resource_id of the id map, as targets."""
    return t.vm_ids.select("resource_id").distinct()


def busiest_vm_target(t: Tables) -> DataFrame:
    """The one resource with the most samples (ties: smallest id), as a one-row target table."""
    counts = t.meter_samples.where(F.col("resource_id").isNotNull()).groupBy("resource_id").count()
    return top_k(counts, [F.col("count").desc(), F.col("resource_id").asc()], 1).select("resource_id")


Targets = DataFrame | str | list[str]


def _resolved(t: Tables, targets: Targets | None) -> DataFrame:
    return graph.known_targets(graph.target_table(t.spark, targets) if targets is not None else all_vm_targets(t), t.vm_ids)


def mac_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Every address text seen in flows with its 48-bit value, NULL when malformed."""
    return traffic.distinct_macs(Tables(spark, root).flow_samples)


def mac_id_map(spark: SparkSession, root: str) -> DataFrame:
    """Known interface addresses with their VM and vertex id."""
    t = Tables(spark, root)
    return traffic.mac_id_map(t.vm_macs, t.vm_ids)


def mac_pair_bandwidth(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Mean bandwidth per ordered address pair over the two hours before as_of."""
    return traffic.mac_pair_bandwidth(Tables(spark, root).flow_samples, as_of)


def vm_edges(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Directed VM traffic edges over the two hours before as_of."""
    return _edges(Tables(spark, root), as_of)


def vm_vertices(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Attributed graph vertices."""
    return _vertices(Tables(spark, root), as_of)


def graph_vertex_set(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """All graph vertices including unattributed edge ends."""
    t = Tables(spark, root)
    return graph.vertex_set(_shared_vertices(t, as_of), _shared_edges(t, as_of))


def resolve_targets(spark: SparkSession, root: str, targets: Targets | None = None,
                    unknown_path: str | None = None) -> DataFrame:
    """Vertex id of each requested VM (NULL when unknown); the unknown ones are also written apart."""
    t = Tables(spark, root)
    wanted = graph.target_table(spark, targets) if targets is not None else t.vm_info.select("resource_id")
    resolved = graph.resolve_targets(wanted, t.vm_ids)
    sinks.write_table(resolved.where(F.col("target_id").isNull()).select("target_vm"),
                      unknown_path or work_path(spark, "unknown_targets"))
    return resolved


def one_hop_neighbors(spark: SparkSession, root: str, as_of: TimeLike = AS_OF,
                      targets: Targets | None = None) -> DataFrame:
    """Vertices one edge away from each target."""
    t = Tables(spark, root)
    return graph.one_hop_neighbors(_edges(t, as_of), _resolved(t, targets))


def neighborhood_members(spark: SparkSession, root: str, as_of: TimeLike = AS_OF,
                         targets: Targets | None = None) -> DataFrame:
    """Each target's own vertex and its one-hop neighbours."""
    t = Tables(spark, root)
    return graph.neighborhood_members(_edges(t, as_of), _resolved(t, targets))


def neighborhood_vertices(spark: SparkSession, root: str, as_of: TimeLike = AS_OF,
                          targets: Targets | None = None) -> DataFrame:
    """Attributed members of each target's neighbourhood."""
    t = Tables(spark, root)
    members = graph.neighborhood_members(_shared_edges(t, as_of), _resolved(t, targets))
    return graph.neighborhood_vertices(members, _shared_vertices(t, as_of))


def neighborhood_links(spark: SparkSession, root: str, as_of: TimeLike = AS_OF,
                       targets: Targets | None = None) -> DataFrame:
    """Edges between attributed members of each target's neighbourhood."""
    t = Tables(spark, root)
    return graph.neighborhood_links(_resolved(t, targets), _shared_vertices(t, as_of), _shared_edges(t, as_of))


def connection_graph_documents(spark: SparkSession, root: str, targets: DataFrame,
                               as_of: TimeLike = AS_OF, targeted: bool = False) -> DataFrame:
    """(target_vm, document) for every requested VM that has an id (see ``graph.connection_graph``)."""
    t = Tables(spark, root)
    return graph.connection_graph(t.meter_samples, t.flow_samples, t.vm_info, t.vm_ids, t.vm_macs, targets, as_of,
                                  targeted)


def connection_graph_document(spark: SparkSession, root: str, as_of: TimeLike = AS_OF,
                              targets: Targets | None = None, out_path: str | None = None) -> DataFrame:
    """Node-link documents of the requested VMs (default: the busiest VM), one file folder per VM.

    A single VM, given by its id, that no table knows is a LookupError, and nothing is written.
    """
    t = Tables(spark, root)
    wanted = graph.target_table(spark, targets) if targets is not None else busiest_vm_target(t)
    if isinstance(targets, str) and graph.known_targets(wanted, t.vm_ids).isEmpty():
        raise LookupError(f"no VM has the id {targets}")
    docs = checkpoint(connection_graph_documents(spark, root, wanted, as_of, targeted=True))
    sinks.write_graph_documents(docs, out_path or work_path(spark, "connection_graph"))
    return docs


def connection_graph_fleet(spark: SparkSession, root: str, as_of: TimeLike = AS_OF,
                           out_path: str | None = None) -> DataFrame:
    """Documents of every known VM as JSON lines {target_vm, document}, replacing the previous run."""
    t = Tables(spark, root)
    docs = connection_graph_documents(spark, root, all_vm_targets(t), as_of, targeted=False)
    path = out_path or work_path(spark, "connection_graph_fleet")
    sinks.write_json_lines(docs, path)
    return spark.read.schema("target_vm string, document string").json(path)


def vm_traffic_degree(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Edge counts and bandwidth in and out of every vertex."""
    return traffic.traffic_degree(_edges(Tables(spark, root), as_of))


def top_talker_links(spark: SparkSession, root: str, as_of: TimeLike = AS_OF, k: int = TOP_K) -> DataFrame:
    """The k heaviest directed edges."""
    e = _edges(Tables(spark, root), as_of)
    return top_k(e, [F.col("bandwidth").desc(), F.col("src").asc(), F.col("dst").asc()], k) \
        .select("rank", "src", "dst", "bandwidth")


def cross_project_traffic(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Edge count and bandwidth between owner projects."""
    t = Tables(spark, root)
    return traffic.attribute_pairs(_edges(t, as_of), t.vm_ids, vm_info_dedup(t.vm_info), "project",
                                   "src_project", "dst_project")


def cross_host_traffic(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Edge count and bandwidth between hypervisor hosts."""
    t = Tables(spark, root)
    return traffic.attribute_pairs(_edges(t, as_of), t.vm_ids, vm_info_dedup(t.vm_info), "hostname",
                                   "src_host", "dst_host")


def project_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Edge count and bandwidth between owner projects per clock hour, over the whole flow history."""
    t = Tables(spark, root)
    hourly = traffic.hourly_edges(t.flow_samples, t.vm_macs, t.vm_ids)
    return traffic.attribute_pairs(hourly, t.vm_ids, vm_info_dedup(t.vm_info), "project",
                                   "src_project", "dst_project", group=("hour_start",))


def external_traffic(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Bandwidth of each VM to and from outside hosts."""
    return traffic.external_traffic(_edges(Tables(spark, root), as_of))


def reciprocal_links(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Vertex pairs with traffic both ways."""
    return traffic.reciprocal_links(_edges(Tables(spark, root), as_of))


def k_hop_neighborhood(spark: SparkSession, root: str, as_of: TimeLike = AS_OF, k: int = 3,
                       targets: Targets | None = None) -> DataFrame:
    """Vertices within k undirected hops of the target (default: the busiest VM)."""
    t = Tables(spark, root)
    wanted = graph.target_table(spark, targets) if targets is not None else busiest_vm_target(t)
    return k_hop(_shared_edges(t, as_of), graph.known_targets(wanted, t.vm_ids), k)


def traffic_components(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """Connected components of the VM-to-VM traffic graph."""
    e = _edges(Tables(spark, root), as_of).where((F.col("src") >= 0) & (F.col("dst") >= 0))
    return connected_components(e)


def traffic_pagerank(spark: SparkSession, root: str, as_of: TimeLike = AS_OF, damping: float = 0.85) -> DataFrame:
    """Bandwidth-weighted PageRank over the internal traffic graph."""
    e = _edges(Tables(spark, root), as_of).where(
        (F.col("src") >= 0) & (F.col("dst") >= 0) & (F.col("src") != F.col("dst")) & (F.col("bandwidth") > 0))
    return pagerank(e, damping)


def unresolved_macs(spark: SparkSession, root: str) -> DataFrame:
    """Flow addresses the inventory does not know."""
    t = Tables(spark, root)
    return traffic.unresolved_macs(t.flow_samples, t.vm_macs, t.vm_ids)


def graph_change_between_windows(spark: SparkSession, root: str, before_as_of: TimeLike = EARLIER_AS_OF,
                                 after_as_of: TimeLike = AS_OF) -> DataFrame:
    """Edges added, removed or kept between two two-hour windows."""
    t = Tables(spark, root)
    return traffic.edge_changes(_edges(t, before_as_of), _edges(t, after_as_of))


def vm_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly VM traffic edges over the whole flow history."""
    t = Tables(spark, root)
    return traffic.hourly_edges(t.flow_samples, t.vm_macs, t.vm_ids)


def approx_distinct_peers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct peers per interface address."""
    return traffic.distinct_peers(Tables(spark, root).flow_samples)


def pair_bandwidth_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p99, exact max and count of bandwidth per interface pair."""
    return traffic.pair_percentiles(Tables(spark, root).flow_samples)


def flow_samples_validation(spark: SparkSession, root: str, clean_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Normalise flow addresses and split unreadable rows into a quarantine table."""
    marked = traffic.validate_flows(Tables(spark, root).flow_samples)
    sinks.write_split(marked, "problem", clean_path or work_path(spark, "flow_samples_clean"),
                      quarantine_path or work_path(spark, "flow_samples_quarantine"))
    return marked


def vm_placement_report(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """VMs that exchange more traffic with VMs on another hypervisor host than with those on their own."""
    t = Tables(spark, root)
    return traffic.better_hosts(_edges(t, as_of), t.vm_ids, vm_info_dedup(t.vm_info))


def metering_flow_check(spark: SparkSession, root: str) -> DataFrame:
    """Hourly network rates of each VM by its own counters, beside those that the switches measured."""
    t = Tables(spark, root)
    return timelines.metered_against_measured(t.meter_samples, traffic.hourly_edges(t.flow_samples, t.vm_macs, t.vm_ids), vm_ids_dedup(t.vm_ids))


def maintenance_impact_report(spark: SparkSession, root: str, as_of: TimeLike = AS_OF) -> DataFrame:
    """VMs, projects and outside peers that would notice if a hypervisor host or switch were taken down."""
    t = Tables(spark, root)
    info, vms = vm_info_dedup(t.vm_info), vm_ids_dedup(t.vm_ids)
    recent = t.flow_samples.where(in_closed_range("timestamp", *trailing_bounds(as_of, traffic.TWO_HOURS)))
    dependents = checkpoint(impact.device_dependents(recent, info, traffic.mac_id_map(t.vm_macs, t.vm_ids), vms))
    return impact.maintenance_impact(dependents, _edges(t, as_of), info, vms)

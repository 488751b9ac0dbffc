"""Iterative graph algorithms over the traffic edges: k-hop reach, connected components, PageRank.

Each is a loop of joins and aggregations. State is one row per vertex (or
per target and vertex); lineage is cut with reliable checkpoints in the
session's checkpoint folder so a lost executor only costs the last step.
Loops that run until they settle ask for merge joins: broadcasts would pass
the state of all vertices through the driver in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct (a, b) adjacency in both directions, self-loops removed."""
    e = edges.where(F.col("src") != F.col("dst"))
    fwd = e.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = e.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.unionByName(back).distinct()


def _cut(df: DataFrame) -> DataFrame:
    return checkpoint(df)


def k_hop(edges: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """(target_vm, id, hops): vertices within k undirected hops of each target, by breadth-first search."""
    adj = _cut(_undirected(edges))
    visited = _cut(targets.select("target_vm", F.col("target_id").alias("id"), F.lit(0).alias("hops")))
    frontier = visited.select("target_vm", "id")
    for step in range(1, k + 1):
        reached = (frontier.join(adj, frontier["id"] == adj["a"], "inner")
                   .select("target_vm", F.col("b").alias("id")).distinct()
                   .join(visited.select("target_vm", "id"), ["target_vm", "id"], "left_anti"))
        new = reached.withColumn("hops", F.lit(step))
        visited = visited.unionByName(new)
        frontier = new.select("target_vm", "id")
        if step < k:
            visited = _cut(visited)
            frontier = visited.where(F.col("hops") == step).select("target_vm", "id")
    return visited.select("target_vm", "id", F.col("hops").cast("int"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """(a, m): the least ``b`` of every ``a``; minima combine before the shuffle, so a busy vertex costs little."""
    return pairs.groupBy("a").agg(F.min("b").alias("m"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least vertex of u's closed neighbourhood."""
    both = _both_ways(pairs)
    least = _least_neighbour(both).select("a", F.least("m", "a").alias("m"))
    out = both.where(F.col("b") > F.col("a")).join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    low = _both_ways(pairs).where(F.col("b") < F.col("a"))
    least = _least_neighbour(low)
    out = low.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """(count, sum of 64-bit hashes) of a set of pairs: equal sets give equal fingerprints."""
    row = pairs.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).collect()[0]
    return row["n"], row["h"]


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every vertex that has an edge; component_id is the least id in the component.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turn each component into a
    star around its least vertex in O(log^2 n) rounds, whatever the
    diameter. Each step takes per-vertex minima and joins them back, so
    adaptive execution can split the join at a busy centre. Every round is
    checkpointed, and the loop ends when the edge set no longer changes
    (compared by count and a sum of 64-bit hashes), which the algorithm
    guarantees to happen.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    pairs = _cut(edges.where(F.col("src") != F.col("dst"))
                 .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    seen, current = None, _fingerprint(pairs)
    while current != seen:
        pairs = _cut(_small_star(_large_star(pairs)))
        seen, current = current, _fingerprint(pairs)
    # A star: every non-centre vertex has one edge to its centre, the least vertex of the component.
    centre = pairs.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component_id"))
    return ends.join(centre.hint("merge"), "id", "left").select(
        "id", F.coalesce("component_id", F.col("id")).alias("component_id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id, component_size): ``component_labels`` with the number of vertices per component."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("id", "component_id", "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_iter: int = 1000,
             steps_per_check: int = 10) -> DataFrame:
    """(id, rank): weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    With dangling mass spread evenly, the teleport and dangling terms add
    the same amount to every vertex, so the solution is proportional to
    that of ``r = (1 - d) / N + d * P r``; that system is iterated (each step
    reads the previous ranks once: one join and one sum by destination) and
    the result is scaled to sum to 1. Several steps are planned between
    reliable checkpoints, and the largest relative change decides when to stop
    (the remaining error is at most about d / (1 - d) times that change).
    Ranks that have not settled after ``max_iter`` steps raise an error.
    """
    e = edges.select("src", "dst", F.col("bandwidth").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    en = _cut(e.join(out_w.hint("merge"), "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    verts = _cut(en.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    n = verts.count()
    if n == 0:
        return verts.select("id", F.lit(0.0).alias("rank"))
    base = F.lit((1.0 - damping) / n)
    # Vertices nobody links to keep the teleport share in every step.
    unreached = _cut(verts.join(en.select(F.col("dst").alias("id")).distinct().hint("merge"), "id", "left_anti")
                     .select("id", base.alias("r")))

    def step(ranks: DataFrame) -> DataFrame:
        contrib = (en.join(ranks.hint("merge"), en["src"] == ranks["id"]).groupBy("dst")
                   .agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        return contrib.select(F.col("dst").alias("id"), (base + F.lit(damping) * F.col("c")).alias("r")) \
                      .unionByName(unreached)

    ranks = verts.select("id", F.lit(1.0 / n).alias("r"))
    done, change = 0, float("inf")
    while change >= tol:
        if done >= max_iter:
            raise RuntimeError(f"PageRank still changes by {change:.1e} after {done} steps; raise max_iter")
        for _ in range(steps_per_check):
            ranks = step(ranks)
        ranks = _cut(ranks)
        done += steps_per_check
        change = (step(ranks).alias("a").join(ranks.alias("b").hint("merge"), "id")
                  .agg(F.max(F.abs(F.col("a.r") - F.col("b.r")) / F.col("a.r")).alias("d")).collect()[0]["d"])
    total = ranks.agg(F.sum("r")).collect()[0][0]
    return ranks.select("id", (F.col("r") / F.lit(total)).alias("rank"))

"""Traffic edges, neighbourhoods and node-link documents on a hand-made five-VM network."""

from __future__ import annotations

import json

from fleetlens.operators import graph, graph_algorithms, traffic
from fleetlens.operators.graph_algorithms import connected_components, k_hop, pagerank
from tests.rows import SCHEMAS, flows, sample, samples, table

AS_OF = "2024-01-02 00:15:00"
T = "2024-01-02 00:00:00"


def mac(vm: str, nic: int) -> str:
    return f"fa:16:3e:00:{ord(vm) - 96:02x}:{nic:02x}"


X = "02:00:00:00:00:01"  # an outside host


def _world(spark, extra_macs=()):
    s = samples(spark, [sample(v, "cpu_util", c, T) for v, c in [("a", 10.0), ("b", 40.0), ("c", 5.0), ("e", 70.0)]])
    info = table(spark, SCHEMAS["vm_info"], [dict(resource_id=v, project=None if v == "c" else "p1",
                                                   user_name="u", hostname="h") for v in "abcde"])
    ids = table(spark, SCHEMAS["vm_ids"], [dict(resource_id=v, id=i + 1) for i, v in enumerate("abcde")])
    macs = table(spark, SCHEMAS["vm_macs"], [dict(mac=mac(v, 1), resource_id=v) for v in "abcde"]
                 + [dict(mac=mac("a", 2), resource_id="a"), dict(mac=mac("a", 2), resource_id="a")]
                 + list(extra_macs))
    f = flows(spark, [
        (mac("a", 1), mac("b", 1), 100.0, T), (mac("a", 1), mac("b", 1), 300.0, T), (mac("a", 2), mac("b", 1), 50.0, T),
        (mac("b", 1), mac("a", 1), 10.0, T), (mac("a", 1), mac("a", 2), 2.0, T), (mac("c", 1), mac("a", 1), 7.0, T),
        (mac("b", 1), mac("c", 1), 3.0, T), (mac("a", 1), mac("d", 1), 9.0, T), (mac("d", 1), mac("b", 1), 6.0, T),
        (mac("c", 1), mac("e", 1), 4.0, T), (mac("a", 1), X, 1.0, T),
        (mac("a", 1).upper(), "fa:16:3e:zz:00:01", 5.0, T),   # malformed end: pair dropped
    ])
    return s, f, info, ids, macs


def test_edges_sum_pair_means(spark):
    s, f, info, ids, macs = _world(spark)
    e = {(r.src, r.dst): r.bandwidth for r in traffic.vm_edges(f, macs, ids, AS_OF).collect()}
    assert e[(1, 2)] == 250.0          # mean of a1->b1 (200) plus a2->b1 (50)
    assert e[(2, 1)] == 10.0 and e[(1, 1)] == 2.0 and e[(3, 1)] == 7.0
    assert e[(1, -1 - 0x020000000001)] == 1.0
    assert len(e) == 9


def _docs(spark, targets):
    s, f, info, ids, macs = _world(spark)
    t = spark.createDataFrame([(x,) for x in targets], "resource_id string")
    return {r.target_vm: json.loads(r.document) for r in graph.connection_graph(s, f, info, ids, macs, t, AS_OF).collect()}


def test_documents_follow_the_neighbourhood_rules(spark):
    docs = _docs(spark, ["a", "d", "e", "unknown"])
    assert set(docs) == {"a", "d", "e"}
    assert [v["id"] for v in docs["a"]["vms"]] == [1, 2, 3]
    assert [(l["source"], l["target"]) for l in docs["a"]["links"]] == [(1, 1), (1, 2), (2, 1), (2, 3), (3, 1)]
    assert [v["id"] for v in docs["d"]["vms"]] == [1, 2]            # the target itself has no CPU
    assert [(l["source"], l["target"]) for l in docs["d"]["links"]] == [(1, 1), (1, 2), (2, 1)]
    assert [v["id"] for v in docs["e"]["vms"]] == [3, 5]
    c = [v for v in docs["a"]["vms"] if v["id"] == 3][0]
    assert "project" in c and c["project"] is None and c["vmid"] == "c" and c["user"] == "u"


def test_fleet_equals_single_runs_and_empty_documents(spark):
    s, f, info, ids, macs = _world(spark)
    fleet = _docs(spark, list("abcde"))
    for v in "ade":
        assert fleet[v] == _docs(spark, [v])[v]
    assert fleet["d"]["vms"] and isinstance(fleet["d"]["links"], list)


def test_repeated_mac_rows_do_not_change_weights(spark):
    s, f, info, ids, macs = _world(spark)
    doubled = macs.unionByName(macs)
    a = sorted(tuple(r) for r in traffic.vm_edges(f, macs, ids, AS_OF).collect())
    b = sorted(tuple(r) for r in traffic.vm_edges(f, doubled, ids, AS_OF).collect())
    assert a == b


def _random_edges(spark, n=40, m=70, seed=3):
    import random
    rnd = random.Random(seed)
    rows = {(rnd.randrange(n), rnd.randrange(n)): rnd.choice([0.5, 1.0, 2.0, 7.25]) for _ in range(m)}
    return spark.createDataFrame([(a, b, w) for (a, b), w in rows.items()], "src long, dst long, bandwidth double"), rows


def test_components_match_union_find(spark):
    df, rows = _random_edges(spark)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in rows:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = {r.id: (r.component_id, r.component_size) for r in connected_components(df).collect()}
    roots = {v: find(v) for v in parent}
    sizes = {r: sum(1 for v in roots if roots[v] == r) for r in set(roots.values())}
    assert got == {v: (roots[v], sizes[roots[v]]) for v in roots}


def test_pagerank_matches_dense_solution(spark):
    import numpy as np
    df, rows = _random_edges(spark)
    rows = {k: w for k, w in rows.items() if k[0] != k[1]}
    df = spark.createDataFrame([(a, b, w) for (a, b), w in rows.items()], "src long, dst long, bandwidth double")
    verts = sorted({v for k in rows for v in k})
    idx = {v: i for i, v in enumerate(verts)}
    n, d = len(verts), 0.85
    out = {}
    for (a, b), w in rows.items():
        out[a] = out.get(a, 0.0) + w
    m = np.zeros((n, n))
    for (a, b), w in rows.items():
        m[idx[b], idx[a]] += w / out[a]
    dangling = np.array([1.0 if v not in out else 0.0 for v in verts])
    g = d * (m + np.outer(np.ones(n), dangling) / n) + (1 - d) / n
    vals, vecs = np.linalg.eig(g)
    r = np.real(vecs[:, np.argmax(np.real(vals))])
    r = r / r.sum()
    got = {row.id: row.rank for row in pagerank(df).collect()}
    for v in verts:
        assert abs(got[v] - r[idx[v]]) <= 1e-6 * r[idx[v]]


def test_k_hop_matches_breadth_first_search(spark):
    df, rows = _random_edges(spark)
    adj = {}
    for a, b in rows:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    start = next(iter(rows))[0]
    dist, frontier = {start: 0}, [start]
    for h in range(1, 4):
        frontier = [y for x in frontier for y in adj.get(x, ()) if y not in dist]
        for y in frontier:
            dist.setdefault(y, h)
        frontier = list(dict.fromkeys(frontier))
    targets = spark.createDataFrame([("t", start)], "target_vm string, target_id long")
    got = {r.id: r.hops for r in k_hop(df, targets, 3).collect()}
    assert got == dist


def test_components_of_long_chains(spark):
    import random
    rnd = random.Random(5)
    ids = list(range(1000, 1300))
    rnd.shuffle(ids)
    chain = [(ids[i], ids[i + 1], 1.0) for i in range(199)]           # one path of 200 vertices
    other = [(ids[i], ids[i + 1], 1.0) for i in range(200, 299)]      # another of 100 vertices
    loops = [(5, 5, 1.0)]                                               # a self-loop alone
    df = spark.createDataFrame(chain + other + loops, "src long, dst long, bandwidth double")
    got = {r.id: (r.component_id, r.component_size) for r in connected_components(df).collect()}
    first, second = set(ids[:200]), set(ids[200:300])
    assert all(got[v] == (min(first), 200) for v in first)
    assert all(got[v] == (min(second), 100) for v in second)
    assert got[5] == (5, 1)


def test_document_links_only_join_listed_vms(spark):
    from fleetlens.plans import graph_jobs
    from tests.conftest import data_dir
    root = f"{data_dir()}/odd"
    t = graph_jobs.Tables(spark, root)
    docs = graph_jobs.connection_graph_documents(spark, root, graph_jobs.all_vm_targets(t)).collect()
    assert len(docs) == t.vm_ids.select("resource_id").distinct().count()
    for row in docs:
        doc = json.loads(row.document)
        ids = [v["id"] for v in doc["vms"]]
        assert ids == sorted(ids) and len(ids) == len(set(ids))
        assert all(l["source"] in ids and l["target"] in ids for l in doc["links"])


def test_edge_weights_add_up_to_pair_means(spark):
    from pyspark.sql import functions as F
    from fleetlens.functions.addresses import mac_to_long
    from fleetlens.plans import graph_jobs
    from tests.conftest import data_dir
    root = f"{data_dir()}/odd"
    pairs = graph_jobs.mac_pair_bandwidth(spark, root)
    known = graph_jobs.mac_id_map(spark, root).select("mac")
    known_macs = [r.mac for r in known.collect()]

    def ok(c):
        return F.col(c).isin(known_macs) | mac_to_long(c).isNotNull()
    resolvable = pairs.where(ok("src_mac") & ok("dst_mac")).agg(F.sum("bandwidth")).collect()[0][0]
    edges = graph_jobs.vm_edges(spark, root).agg(F.sum("bandwidth")).collect()[0][0]
    assert abs(resolvable - edges) <= 1e-9 * abs(edges)


def test_targeted_documents_equal_fleet_documents(spark):
    from fleetlens.plans import graph_jobs
    from tests.conftest import data_dir
    root = f"{data_dir()}/odd"
    t = graph_jobs.Tables(spark, root)
    everyone = graph_jobs.all_vm_targets(t)
    fleet = {r.target_vm: json.loads(r.document)
             for r in graph_jobs.connection_graph_documents(spark, root, everyone, targeted=False).collect()}
    busy = sorted(fleet, key=lambda k: (-len(fleet[k]["links"]), k))[:6] + ["not-a-vm"]
    few = spark.createDataFrame([(v,) for v in busy], "resource_id string")
    targeted = {r.target_vm: json.loads(r.document)
                for r in graph_jobs.connection_graph_documents(spark, root, few, targeted=True).collect()}
    assert targeted == {v: fleet[v] for v in busy if v in fleet}


def test_components_with_one_large_star(spark):
    spokes = [(i, 7, 1.0) if i % 2 else (7, i, 1.0) for i in range(100, 3100)]
    apart = [(i, i + 1, 1.0) for i in range(5000, 5010, 2)]
    df = spark.createDataFrame(spokes + apart, "src long, dst long, bandwidth double")
    got = {r.id: (r.component_id, r.component_size) for r in connected_components(df).collect()}
    assert got[7] == (7, 3001) and all(got[i] == (7, 3001) for i in range(100, 3100))
    assert all(got[i + 1] == (i, 2) for i in range(5000, 5010, 2))


def test_pagerank_that_does_not_settle_raises(spark):
    import pytest
    df, _ = _random_edges(spark)
    with pytest.raises(RuntimeError, match="still changes"):
        pagerank(df.withColumn("bandwidth", df.src * 0 + 1.0), tol=1e-300, max_iter=10)


def _loop_plans(monkeypatch, run) -> str:
    """Plans of everything that ``run`` checkpoints on its way."""
    real, plans = graph_algorithms.checkpoint, []
    monkeypatch.setattr(graph_algorithms, "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or real(df))
    run().collect()
    return "\n".join(plans)


def test_components_do_not_broadcast_vertices(spark, monkeypatch):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "src long, dst long")
    assert "BroadcastHashJoin" not in _loop_plans(monkeypatch, lambda: graph_algorithms.component_labels(edges))


def test_pagerank_does_not_broadcast_ranks(spark, monkeypatch):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0)], "src long, dst long, bandwidth double")
    assert "BroadcastHashJoin" not in _loop_plans(monkeypatch, lambda: pagerank(edges))

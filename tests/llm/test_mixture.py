import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import mixture


def plain_targets(sizes: dict, weights: dict, total: float, limit: float) -> dict:
    """Share out by weight, hold what exceeds its limit, and share the rest again."""
    held, left = {}, total * sum(sizes.values())
    while True:
        free = [k for k in sizes if k not in held]
        shares = {k: left * weights[k] / sum(weights[f] for f in free) for k in free}
        over = [k for k in free if shares[k] > limit * sizes[k]]
        if not over:
            return held | shares
        for k in over:
            held[k] = limit * sizes[k]
            left -= held[k]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, "w " * (i * 7919 % 60), ["hot", "hot", "hot", "a", "é", None, "b"][i % 7], "x") for i in range(700)]
    rows += [(700, None, "a", "y"), (701, "", "empty", "y"), (1, "w", "a", "z"), (1, "w", "a", "z")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)


def weights_of(spark, slope=0.0):
    return spark.createDataFrame([("hot", 1.0, slope), ("a", 3.0, slope), ("é", 40.0, slope), (None, 2.0, -slope),
                                  ("b", 0.5, slope), ("empty", 1.0, 0.0)], "source string, weight double, slope double")


def test_plan(spark, corpus):
    rows, df = corpus
    plan = mixture.plan_mixture(df, weights_of(spark, 0.5), total=1.5, limit=2.0).select("doc_id", "source", "text", "_mix.*")
    got = plan.collect()
    assert len(got) == len(rows)
    sizes, taken, longest, targets = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len(re.findall(mixture.WORD, r.text or ""))
        assert r.taken == len(r.positions) * r["size"] <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions)
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
        targets[r.source] = r.target
    want = plain_targets(sizes, {"hot": 1, "a": 3, "é": 40, None: 2, "b": 0.5, "empty": 1}, 1.5, 2)
    for k in sizes:
        assert targets[k] == pytest.approx(want[k]) and abs(taken[k] - want[k]) <= longest[k] / 2
        assert all(r.source_size == sizes[k] for r in got if r.source == k)
    again = mixture.plan_mixture(df.repartition(2), weights_of(spark, 0.5), total=1.5).select("doc_id", "source", "text", "_mix.*")
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_schedule_shapes_the_order(spark, corpus):
    rows, df = corpus
    clashing = df.withColumns({"_mix": F.lit(1), "_position": F.lit(2), "positions": F.lit(3)})
    mixed = mixture.mix_documents(clashing, weights_of(spark, 1.0), total=1.0).collect()
    assert list(mixed[0].asDict()) == clashing.columns
    late = [i for i, r in enumerate(mixed) if r.source == "hot"]
    early = [i for i, r in enumerate(mixed) if r.source is None]
    assert sum(late) / len(late) > 1.4 * sum(early) / len(early)


def test_due_inverts_the_integral(spark):
    df = spark.range(101).select((F.col("id") / 100).alias("t")).crossJoin(
        spark.createDataFrame([(-1.0,), (-0.3,), (0.0,), (1.0,)], "a double"))
    share = F.col("t") + F.col("a") * (F.col("t") * F.col("t") - F.col("t"))
    assert df.where(F.abs(mixture._due(share, F.col("a")) - F.col("t")) > 1e-6).count() == 0


def test_empty_table(spark, corpus):
    assert mixture.mix_documents(corpus[1].limit(0), weights_of(spark)).count() == 0

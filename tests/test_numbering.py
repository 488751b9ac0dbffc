import random

from pyspark.sql import functions as F

from fleetlens.operators.common import numbered


def test_places_equal_a_plain_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 1, 1, 2, rnd.randint(0, 50)]), f"k{i}") for i in range(2000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "n int, key string").repartition(7)
    found = numbered(df, [F.desc("n"), F.asc("key")], "place")
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.n, r.key) for r in sorted(found.collect(), key=lambda r: r.place)] == want
    assert sorted(r.place for r in found.collect()) == list(range(2000))
    assert "Window" not in found._jdf.queryExecution().toString()


def test_no_rows(spark):
    assert numbered(spark.createDataFrame([], "n int"), ["n"], "place").collect() == []

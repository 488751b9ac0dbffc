import math
import random

import pytest

from fleetlens.operators.profiles import k_means, typical_load
from fleetlens.plans.meter_jobs import vm_workload_profiles
from tests.conftest import data_dir
from tests.rows import sample, samples


def assert_well_grouped(rows: list[tuple], k: int) -> None:
    """Rows of (id, x, y, ..., profile): none is much farther from its own centre than from another's."""
    points = [r[1:-1] for r in rows]
    columns = []
    for values in zip(*points):
        mean = sum(values) / len(values)
        deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        columns.append([(v - mean) / deviation if max(values) > min(values) else 0.0 for v in values])
    scaled, groups = list(zip(*columns)), {}
    for point, row in zip(scaled, rows):
        groups.setdefault(row[-1], []).append(point)
    centres = {g: [sum(x) / len(own) for x in zip(*own)] for g, own in groups.items()}
    assert sorted(groups) == list(range(min(k, len(set(points)))))
    for point, row in zip(scaled, rows):
        assert all(math.dist(point, centres[row[-1]]) <= 1.01 * math.dist(point, c) + 1e-9 for c in centres.values())
    assert len({(p, r[-1]) for p, r in zip(points, rows)}) == len(set(points))  # equal points share a group


def table(kind: str) -> list[tuple[float, float]]:
    rnd = random.Random(kind)
    if kind == "spread":
        return [(rnd.gauss(0, 5), rnd.random()) for _ in range(300)]
    if kind == "lumps":
        return [(rnd.gauss(c * 100, 1), rnd.gauss(c % 3, 0.1)) for c in range(7) for _ in range(30)]
    if kind == "equal":
        return [(float(i % 3), 7.0) for i in range(50)]
    if kind == "few":
        return [(1.0, 2.0), (1.0, 2.0), (3.0, 2.0), (1.0, 5.0)]
    return [(0.1, 0.1)] * 9 if kind == "one" else [(0.0, 0.0)] * 200 + [(1e6, 1.0), (1e6, 2.0), (-1e6, 3.0), (5.0, 4.0)]


@pytest.mark.parametrize("kind", ["spread", "lumps", "equal", "few", "one", "outliers"])
@pytest.mark.parametrize("k", [1, 4, 5])
def test_rows_are_near_their_centres(spark, kind, k):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(table(kind))], "id int, x double, y double")
    assert_well_grouped([tuple(r) for r in k_means(rows, ["x", "y"], k).collect()], k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_of_a_fleet(spark, folder):
    rows = vm_workload_profiles(spark, f"{data_dir()}/{folder}").collect()
    assert rows and len({r.resource_id for r in rows}) == len(rows)
    assert_well_grouped([tuple(r) for r in rows], 5)


def test_empty_table(spark):
    assert k_means(spark.createDataFrame([], "id int, x double"), ["x"], 3).collect() == []


def test_typical_load_needs_all_meters(spark):
    at = "2026-05-04 10:00:00"
    rows = [sample("a", "cpu_util", 2.0, at), sample("a", "cpu_util", None, at), sample("a", "cpu_util", 4.0, at), sample("a", "mem", 1.0, at),
            sample("b", "cpu_util", 2.0, at), sample("b", "mem", None, at), sample(None, "mem", 1.0, at), sample(None, "cpu_util", 1.0, at)]
    found = typical_load(samples(spark, rows + rows[:1]), {"cpu_util": "cpu", "mem": "memory"})
    assert [tuple(r) for r in found.collect()] == [("a", 3.0, 1.0)]

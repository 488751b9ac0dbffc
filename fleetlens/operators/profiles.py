"""Grouping VMs by their typical load with k-means, without bringing them together in one place."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint

Point = tuple[float, ...]


def typical_load(samples: DataFrame, meters: dict[str, str]) -> DataFrame:
    """One row per VM that has readings of all ``meters``: resource_id and, named as ``meters`` says, their means.

    Each message counts once, and NULL readings don't.
    """
    rows = (samples.where(F.col("counter_name").isin(*meters) & F.col("resource_id").isNotNull() & F.col("counter_volume").isNotNull())
            .select("resource_id", "counter_name", "counter_volume", "message_id").dropDuplicates(["message_id"]))
    means = [F.avg(F.when(F.col("counter_name") == meter, F.col("counter_volume"))).alias(name) for meter, name in meters.items()]
    return rows.groupBy("resource_id").agg(*means).dropna()


def _scaled(points: DataFrame, columns: Sequence[str]) -> Column:
    """The columns as an array, each with mean 0 and deviation 1, or all 0 if it is constant."""
    stats = points.agg(*[f(c).alias(f"{name}_{c}") for c in columns
                         for name, f in (("mean", F.avg), ("deviation", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    varies = lambda c: stats[f"most_{c}"] is not None and stats[f"most_{c}"] > stats[f"least_{c}"] and stats[f"deviation_{c}"] > 0
    return F.array(*[(F.col(c) - stats[f"mean_{c}"]) / stats[f"deviation_{c}"] if varies(c) else F.lit(0.0) for c in columns])


def _distances(point: Column, centres: list[Point]) -> Column:
    """Squared distances of a point to all centres."""
    square = lambda x: x * x
    return F.array(*[sum((square(point[i] - float(x)) for i, x in enumerate(centre)), F.lit(0.0)) for centre in centres])


def _nearest(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _spread_out(points: DataFrame, size: int, k: int) -> list[Point]:
    """Up to k different points: the farthest from the middle, and then always the farthest from those before it."""
    centres: list[Point] = []
    while len(centres) < k:
        away = F.array_min(_distances(F.col("point"), centres or [(0.0,) * size]))
        far = points.agg(F.max(F.struct(away.alias("away"), "point")).alias("far")).first()["far"]
        if far is None or centres and far["away"] == 0:
            break
        centres.append(tuple(far["point"]))
    return centres


def k_means(rows: DataFrame, columns: Sequence[str], k: int, tolerance: float = 1.01, name: str = "profile") -> DataFrame:
    """Add ``name``, from 0 to k - 1: groups of rows that are near to each other in the scaled ``columns``.

    It ends when no row is more than ``tolerance`` times as far from the mean of
    its own group as from another's. Equal rows share a group, and no group is
    empty; there are fewer than k only if there are fewer different rows. Each
    step is one aggregation over all rows that returns k means to the driver.
    Columns must not be NULL.
    """
    rows = checkpoint(rows)
    scaled = _scaled(rows, columns)
    points = checkpoint(rows.select(scaled.alias("point")).groupBy("point").count())
    centres = _spread_out(points, len(columns), k)
    if not centres:
        return rows.withColumn(name, F.lit(0))
    point, before = F.col("point"), None
    while True:
        to = _distances(point, centres)
        group = _nearest(to)
        # Rows are still in the groups of the centres before, whose means the present centres are.
        strays = F.lit(True) if before is None else F.get(to, _nearest(_distances(point, before))) > (tolerance - 1e-6) ** 2 * F.array_min(to)
        found = points.groupBy(group.alias("group")).agg(
            *[(F.sum(point[i] * F.col("count")) / F.sum("count")).alias(f"mean{i}") for i in range(len(columns))],
            F.count_if(strays).alias("strays"), F.max(F.struct(F.array_min(to).alias("away"), "point")).alias("far")).collect()
        if before is not None and not sum(r["strays"] for r in found):
            return rows.withColumn(name, _nearest(_distances(scaled, before)))
        means = {r["group"]: tuple(r[f"mean{i}"] for i in range(len(columns))) for r in found}
        moved = [means.get(g, centre) for g, centre in enumerate(centres)]
        lost = [g for g in range(len(centres)) if g not in means]
        if lost:  # a group without rows starts again at the row that is farthest from its centre
            moved[lost[0]] = tuple(max(r["far"] for r in found)["point"])
        before, centres = (None if lost else centres), moved

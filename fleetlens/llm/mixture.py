"""Mixing sources to target weights, with a curriculum that changes over training time.

Every source gets a target number of words from its weight. Its documents form
a stream, in an order drawn by hash, that starts again when it ends. While
training time runs from 0 to 1, a source is read at the rate
``1 + slope * (2 * time - 1)``: the integral of that schedule is the share of
its target read so far, and inverting it gives the time at which each document
of the stream is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a source's stream, so that no task orders a whole source.
PARTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, total: float, limit: float) -> DataFrame:
    """(key, target) from (key, size, weight): ``total * sum(size)`` words shared out by weight.

    No target exceeds ``limit`` times its source's size; what is left over goes
    to the others by weight. With sources in the order in which they reach
    their limits, the level that solves this is the highest of the levels that
    result from holding the first 0, 1, 2, ... sources at their limits.
    """
    bound = F.col("size") * F.lit(float(limit))
    order = Window.orderBy(bound / F.col("weight"), "key")
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = F.coalesce(F.sum(bound).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("size").over(every) * F.lit(float(total)) - held) / sharing)
    return levels.select("key", F.least(bound, F.max("level").over(every) * F.col("weight")).alias("target"))


def _due(share: Column, slope: Column) -> Column:
    """The time at which the integral of ``1 + slope * (2 t - 1)`` reaches ``share``."""
    start = 1 - slope
    root = F.sqrt(F.greatest(start * start + 4 * slope * share, F.lit(0.0)))
    return F.when(share <= 0, 0.0).otherwise(F.least(2 * share / (start + root), F.lit(1.0)))


def plan_mixture(docs: DataFrame, weights: DataFrame, total: float = 1.0, limit: float = 2.0, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with a column ``_mix`` of struct(size, source_size, target, taken, positions).

    ``weights`` has one row (source, weight, slope) for each source, with a
    positive weight and a slope from -1 (read early) to 1 (read late); a NULL
    source is a source like any other. ``size`` counts a text's words (0 for NULL).
    A document is taken once for each pass of the stream in which the target
    reaches its middle, so a source's taken words miss its target by half a
    document at most, and no document is taken more than ``limit`` times,
    rounded up. ``positions`` holds the time from 0 to 1 at which each of these
    copies is due. The order depends on ids, texts and ``seed`` only. Documents
    of sources without weight are left out.
    """
    key = lambda source: F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    own = {c: f"_doc_{i}" for i, c in enumerate(docs.columns)}  # out of the way of the columns added here
    rows = docs.select(*[F.col(f"`{c}`").alias(o) for c, o in own.items()], key(F.col(source_col)).alias("key"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       drawn.alias("drawn")).withColumn("part", F.pmod("drawn", F.lit(PARTS)))

    parts = rows.groupBy("key", "part").agg(F.sum("size").alias("size"))
    sizes = parts.groupBy("key").agg(F.sum("size").alias("size"))
    rates = sizes.join(weights.select(key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"),
                                      F.col("slope").cast("double").alias("slope")), "key")
    targets = source_targets(rates, total, limit)
    stream = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("before", F.coalesce(F.sum("size").over(stream), F.lit(0))).drop("size")
               .join(rates.withColumnRenamed("size", "source_size").drop("weight"), "key").join(targets, "key"))

    within = Window.partitionBy("key", "part").orderBy("drawn", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["key", "part"])
    start = F.col("before") + F.col("within")
    passes = F.ceil((F.col("target") - start - F.col("size") / 2) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(passes, F.lit(0))).otherwise(0).cast("int")
    placed = placed.withColumn("start", start).withColumn("copies", copies)
    share = lambda i: (F.col("start") + i * F.col("source_size")) / F.col("target")
    positions = F.transform(F.slice(F.sequence(F.lit(0), "copies"), F.lit(1), F.col("copies")),
                            lambda i: _due(share(i), F.col("slope")))
    return placed.select(*[F.col(o).alias(c) for c, o in own.items()], F.struct("size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                                           positions.alias("positions")).alias("_mix"))


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in training order: each as often as the mixture takes it, sorted by position.

    Takes the options of ``plan_mixture``. A document that is not taken is left out.
    """
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}  # out of the way of the columns of the plan
    used = {name: own[options.get(name, default)] for name, default in
            (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source"))}
    plan = plan_mixture(docs.select(*[F.col(f"`{c}`").alias(o) for c, o in own.items()]), weights, **{**options, **used})
    taken = plan.select(*own.values(), F.explode("_mix.positions").alias("position"))
    return taken.orderBy("position").select(*[F.col(o).alias(c) for c, o in own.items()])

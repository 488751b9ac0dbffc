"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint

# Largest row count of a side table that may be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a side table only after checking its size; otherwise leave the join to the planner.

    The check is one count over the (small) table; a side that has grown past
    the bound falls back to an ordinary shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def least_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` (NULL first, text by code point).

    Implemented as ``min(struct(...))``, which aggregates partially before the
    shuffle, so a key holding a large share of the rows costs nothing extra.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    picked = df.groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*key, *[F.col("_row").getField(c).alias(c) for c in [*order, *rest]]).select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with 1-based ranks.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps k rows);
    only those k rows are then numbered.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def numbered(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: each row's place in ``order`` over the whole table, from 0 without gaps.

    Rows are sorted within range partitions, and each partition is offset by
    the row counts of those before it, so no task sees more than its own
    range. One count per partition reaches the driver. The ranges are
    checkpointed: drawn anew after a lost executor, their bounds could differ.
    Rows equal in ``order`` get different places, in no fixed order.
    """
    placed = checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)  # the upper bits of such an id are the partition's number
    sizes = dict(placed.groupBy(part).count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    within = F.col(name).bitwiseAND((1 << 33) - 1)
    return placed.withColumn(name, F.get(F.lit(before), part.cast("int")) + within)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each carried column: its value on the previous row of the key in ``order``.

    A plain ``lag`` over ``partitionBy(keys)`` sends every row of a key to one
    task, which fails when one key holds a large share of the data. Here rows
    are windowed per (key, bucket), and the first row of each bucket takes the
    last row of the nearest earlier non-empty bucket from a per-bucket summary
    (one row per key and bucket), so no task sees more than one bucket.
    """
    cols = list(dict.fromkeys([*order, *carry]))
    b = "_bucket"
    base = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    rows = base
    for c in cols:
        rows = rows.withColumn(prefix + c, F.lag(c).over(w))
    rows = rows.withColumn("_first", F.row_number().over(w) == 1)

    # The last row of each bucket comes straight from a partial aggregation of the input.
    last = base.groupBy(*keys, b).agg(F.max(F.struct(*cols)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(b)
    carried = last.select(*keys, b, F.lag("_last").over(wb).alias("_carry"))

    joined = rows.join(carried, [*keys, b], "left")
    for c in cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_first"), F.col("_carry").getField(c)).otherwise(F.col(prefix + c)))
    return joined.drop("_first", "_carry", b)


def with_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket: Column) -> DataFrame:
    """``with_previous`` plus ``seq``: the row's 1-based position within its key in ``order``.

    Positions are numbered per (key, bucket) and offset by the row counts of
    the key's earlier buckets, taken from a per-bucket summary.
    """
    b = "_seq_bucket"
    rows = with_previous(df.withColumn(b, bucket), keys, order, carry, F.col(b))
    w = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_n", F.row_number().over(w))
    counts = rows.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_cnt"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_cnt").over(wb), F.lit(0)).alias("_off"))
    return (rows.join(offsets, [*keys, b], "inner")
            .withColumn("seq", F.col("_off") + F.col("_n")).drop("_n", "_off", b))

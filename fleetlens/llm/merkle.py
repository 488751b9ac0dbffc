"""Merkle trees over a dataset: one digest for all rows, and a short proof for each.

Every group of rows has a tree of SHA-256 digests, and a further tree joins the
groups. Two neighbours make the node above them; a last one without a neighbour
is hashed alone. A tree is stored in blocks of a few levels, each a row of a
Parquet table with its nodes in van Emde Boas order: the upper half of the levels
first, then each subtree below it, and all of them ordered in the same way. The
nodes on the way from a leaf to the root so lie close together, whatever the
size of a cache line or page. Roots of blocks are the leaves of the next layer of
blocks, so no task sees more than one block at a time, however large a group is.
"""

from __future__ import annotations

from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.common import numbered

HEIGHT = 8  # levels of a block above its leaves
DIGEST = 32  # bytes of a digest
# Of each level: the sibling's digest after '<' or '>', the side it is on; empty if there is none.
PATH = T.ArrayType(T.StringType())
CHECKED = T.StructType([T.StructField("proof_sha256", T.StringType()), T.StructField("folded_root", T.StringType())])


def row_digest(fields: list[Column]) -> Column:
    """SHA-256, in hexadecimal, of a row's fields: '-' for NULL, else the length in bytes, ':' and the value as text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def join_digests(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


@cache
def addresses(height: int) -> list[np.ndarray]:
    """Places of a tree's nodes in van Emde Boas order: an array for each level, the leaves' first."""
    if height == 0:
        return [np.zeros(1, int)]
    upper = (height + 1) // 2  # levels of the upper tree
    below = addresses(height - upper)
    starts = (1 << upper) - 1 + np.arange(1 << upper) * ((2 << (height - upper)) - 1)
    return [(starts[:, None] + places).ravel() for places in below] + addresses(upper - 1)


def build_block(leaves: list[bytes], height: int | None = None) -> bytes:
    """Digests of a block's nodes in van Emde Boas order, the root first; zeros where there is no node.

    ``height`` is the number of levels above the leaves, however few these are; without it, a tree ends at its root.
    """
    height = (len(leaves) - 1).bit_length() if height is None else height
    nodes = np.zeros(((2 << height) - 1, DIGEST), np.uint8)
    level = [leaf.hex() for leaf in leaves]
    for places in addresses(height):
        nodes[places[:len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
        level = [join_digests(level[i:i + 2]) for i in range(0, len(level), 2)]
    return nodes.tobytes()


def block_paths(nodes: bytes, leaves: int, above: list[str]) -> list[list[str]]:
    """The path of each leaf of a block, given that of the block's root."""
    levels = []
    for places in addresses((len(nodes) // DIGEST).bit_length() - 1)[:-1]:
        level = [nodes[p * DIGEST:(p + 1) * DIGEST].hex() for p in places[:leaves]]
        levels.append([("<" if i % 2 else ">") + level[i ^ 1] if i ^ 1 < leaves else "" for i in range(leaves)])
        leaves = (leaves + 1) // 2
    return [[level[i >> depth] for depth, level in enumerate(levels)] + above for i in range(len(levels[0]) if levels else leaves)]


def fold(digest: str, path: list[str]) -> str:
    """The root that a leaf's digest and its path lead to."""
    for step in path:
        digest = join_digests([step[1:], digest] if step[:1] == "<" else [digest, step[1:]])
    return digest


@F.arrow_udf(T.BinaryType())
def _build(leaves: pa.Array, heights: pa.Array) -> pa.Array:
    return pa.array(map(build_block, leaves.to_pylist(), heights.to_pylist()), pa.binary())


@F.arrow_udf(T.ArrayType(PATH))
def _paths(nodes: pa.Array, leaves: pa.Array, above: pa.Array) -> pa.Array:
    return pa.array(map(block_paths, nodes.to_pylist(), leaves.to_pylist(), above.to_pylist()), pa.list_(pa.list_(pa.string())))


@F.arrow_udf(T.ArrayType(CHECKED))
def _check(nodes: pa.Array, received: pa.Array, above: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("proof_sha256", pa.string()), ("folded_root", pa.string())]))
    return pa.array([[{"proof_sha256": join_digests([s[1:] for s in path]), "folded_root": fold(leaf.hex(), path)}
                      for leaf, path in zip(leaves, block_paths(block, len(leaves), top))]
                     for block, leaves, top in zip(nodes.to_pylist(), received.to_pylist(), above.to_pylist())], kind)


def write_trees(leaves: DataFrame, path: str, height: int = HEIGHT) -> list[DataFrame]:
    """Store trees over ``leaves`` (tree, size, position, digest) as layers of blocks, the lowest first.

    ``size`` is the tree's number of leaves, and ``position`` a leaf's place
    among them. The lowest blocks keep further columns of the leaves, in
    ``leaves``. Each layer is a Parquet table in a new folder under ``path``.
    """
    spark, layers = leaves.sparkSession, []
    while True:
        rest = [c for c in leaves.columns if c not in ("tree", "size", "position", "digest")]
        last = F.col("size") <= 1 << height
        blocks = (leaves.groupBy("tree", "size", F.shiftright("position", height).alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("position", "digest", *rest))).alias("leaves"))
                  .select("tree", "size", "block", last.alias("last"), "leaves",
                          _build(F.col("leaves.digest"), F.when(~last, F.lit(height))).alias("nodes")))
        blocks.write.parquet(f"{path}/{len(layers)}")
        layers.append(spark.read.parquet(f"{path}/{len(layers)}"))
        leaves = layers[-1].where("not last").select("tree", F.ceil(F.col("size") / (1 << height)).alias("size"),
                                                     F.col("block").alias("position"), _root())
        if leaves.isEmpty():
            return layers


def _root() -> Column:
    return F.substring("nodes", 1, DIGEST).alias("digest")


def tree_roots(layers: list[DataFrame]) -> DataFrame:
    """(tree, digest) of every stored tree."""
    return reduce(DataFrame.unionByName, [layer.where("last").select("tree", _root()) for layer in layers])


def with_paths(layers: list[DataFrame], above: DataFrame, height: int = HEIGHT) -> DataFrame:
    """The lowest blocks, each with the path of its root: ``above`` (tree, above) has those of the trees' roots."""
    paths = None
    for layer in reversed(layers):
        blocks = layer.where("last").join(above, "tree")
        if paths is not None:
            blocks = blocks.unionByName(layer.where("not last").join(paths, ["tree", "block"]))
        paths = blocks.select("tree", F.col("block").alias("_parent"), F.posexplode(_paths("nodes", F.size("leaves"), "above")))
        paths = paths.select("tree", (F.shiftleft("_parent", height) + F.col("pos")).alias("block"), F.col("col").alias("above"))
    return blocks


def audit(docs: DataFrame, path: str, fields: list[str], received: dict[str, str], group_col: str = "lang",
          id_col: str = "doc_id", height: int = HEIGHT) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified): write a manifest of all rows, and check what was received.

    A row's leaf is the digest of its ``fields``. Leaves of a group are in order
    of ``id_col``, and groups in order of their value, both with NULL first; rows
    that share an id are in order of their digests. ``received`` maps fields to
    the columns that hold them as they arrived. ``folded_root`` is the root that
    follows from those and the row's proof, the siblings on its way to the root;
    a row is verified if it is the manifest's. The manifest stays in the new
    folder ``path``: ``rows`` has the trees of groups, ``groups`` the one above
    them. An empty table has no root, and gives no rows.
    """
    spark = docs.sparkSession
    digest = lambda names: F.unhex(row_digest([F.col(n) for n in names]))
    rows = docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), digest(fields).alias("digest"),
                       digest([received.get(f, f) for f in fields]).alias("received"))
    rows = numbered(rows, ["group", "id", "digest"], "place")
    # A tree is named by the place of its first leaf, so trees are in order of their groups.
    trees = rows.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    leaves = rows.join(trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("position"), "digest", "id", "received")
    layers = write_trees(leaves, f"{path}/rows", height)
    subroots = tree_roots(layers)
    count = subroots.count()
    groups = numbered(subroots.withColumnRenamed("tree", "of"), ["of"], "position")
    top = write_trees(groups.select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), "position", "digest", "of"),
                      f"{path}/groups", height)
    root = next((bytes(r.digest).hex() for r in tree_roots(top).collect()), None)  # one row

    start = spark.createDataFrame([(0, [])], T.StructType([T.StructField("tree", T.LongType()), T.StructField("above", PATH)]))
    above = with_paths(top, start, height).select(F.explode(F.arrays_zip("leaves", _paths("nodes", F.size("leaves"), "above").alias("path"))).alias("x"))
    above = above.select(F.col("x.leaves.of").alias("tree"), F.col("x.path").alias("above"), F.hex("x.leaves.digest").alias("subroot"))
    blocks = with_paths(layers, above.drop("subroot"), height).join(above.select("tree", "subroot"), "tree")
    found = blocks.select("subroot", F.explode(F.arrays_zip("leaves", _check("nodes", F.col("leaves.received"), "above").alias("check"))).alias("x"))
    return found.select(F.col("x.leaves.id").alias(id_col), F.lower(F.hex("x.leaves.digest")).alias("leaf"), F.lower("subroot").alias("subroot"),
                        F.lit(root).alias("root"), "x.check.proof_sha256", "x.check.folded_root",
                        (F.col("x.check.folded_root") == F.lit(root)).alias("verified"))

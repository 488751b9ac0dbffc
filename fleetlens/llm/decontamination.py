"""Benchmark passages in training documents, found by winnowing.

Of every ``window`` consecutive words, the least hash of its word k-grams is
kept, in documents and in benchmark items alike. Two texts that share a window
therefore keep the same k-gram at the same place in it, and an equality join
of the kept hashes meets at least once in each shared window. Each meeting is
extended word by word to both sides, and counts if it spans a whole window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import ascii_lower

# What ends a word: ASCII characters other than letters and digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 5
# A kept k-gram is a long: its hash above, its place in the text in the low bits.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1
# Most rows of item fingerprints that are broadcast at once (some 400 bytes each); more are joined block by block.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def _kept_grams(texts: DataFrame, window: int) -> DataFrame:
    """``texts`` with a row for each k-gram that winnowing keeps of column ``words``: its ``hash`` and ``place``."""
    gram = min(GRAM, window)
    span = window - gram + 1
    after = lambda c, x, i, n: [x, *(F.get(c, i + j) for j in range(1, n))]
    first = lambda c, n: F.slice(c, F.lit(1), F.greatest(F.size(c) - n + 1, F.lit(0)))
    # Equal words in different case share a hash; the words themselves are compared later.
    out = texts.withColumn("w", F.transform("words", lambda x: F.xxhash64(F.lower(x))))
    out = out.withColumn("g", F.transform(first(F.col("w"), gram), lambda x, i: F.xxhash64(*after(F.col("w"), x, i, gram))
                                          .bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))))
    if span > 1:
        out = out.withColumn("g", F.array_distinct(F.transform(
            first(F.col("g"), span), lambda x, i: F.least(*after(F.col("g"), x, i, span)))))
    # The outer form keeps the optimizer from computing the grams a second time in a filter on their number.
    out = out.select(*texts.columns, F.explode_outer("g").alias("g"))
    return out.select(*texts.columns, F.shiftright("g", PLACE_BITS).alias("hash"),
                      F.col("g").bitwiseAND(F.lit(PLACE)).cast("int").alias("place"))


def _around(window: int) -> list[Column]:
    """The k-gram at ``place`` and up to a window's rest of words before (nearest first) and after it."""
    gram = min(GRAM, window)
    rest, place, n = window - gram, F.col("place"), F.size("words")
    lower = lambda c: F.transform(c, lambda x: ascii_lower(x))
    before = F.slice("words", F.greatest(place - rest, F.lit(0)) + 1, F.least(place, F.lit(rest)))
    return [lower(F.slice("words", place + 1, F.lit(gram))).alias("gram"), F.reverse(lower(before)).alias("before"),
            lower(F.slice("words", F.least(place + gram, n) + 1, F.lit(rest))).alias("after")]


def _common_start(a: Column, b: Column, n: int) -> Column:
    """How many of the first ``n`` elements are equal before one differs."""
    run = F.lit(0)
    for i in reversed(range(n)):
        run = F.when(F.get(a, F.lit(i)) == F.get(b, F.lit(i)), run + 1).otherwise(0)
    return run


def _hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(id, digest, item, start, end) of shared spans; ``end`` is exclusive."""
    gram = min(GRAM, window)
    known = _kept_grams(items, window).where(F.col("hash").isNotNull()).select(
        F.col("hash").alias("item_hash"), "item", F.struct(*_around(window)).alias("theirs"))
    blocks = -(-known.count() // BROADCAST_ROWS)
    kept = _kept_grams(docs, window)
    found = []
    for block in range(blocks):
        side = known.where(F.pmod(F.hash("item"), F.lit(blocks)) == block)
        met = kept.join(F.broadcast(side), F.col("hash") == F.col("item_hash"))
        met = met.select("id", "digest", "item", "place", "theirs", F.struct(*_around(window)).alias("own"))
        run = lambda part: _common_start(F.col(f"own.{part}"), F.col(f"theirs.{part}"), window - gram)
        span = F.struct((F.col("place") - run("before")).alias("start"), (F.col("place") + gram + run("after")).alias("end"))
        # Exploding one span keeps the comparison of words above the join; the optimizer would otherwise make it
        # a join condition and copy each document's words for every k-gram.
        met = met.select("id", "digest", "item", F.explode_outer(F.array(
            F.when(F.col("own.gram") == F.col("theirs.gram"), span))).alias("span"))
        found.append(met.where(F.col("span.end") - F.col("span.start") >= window).select("id", "digest", "item", "span.*"))
    return reduce(DataFrame.unionByName, found)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items) for every row of ``docs``.

    A word is hit if it lies in ``window`` consecutive words that an item has
    too; an item of fewer words counts only as a whole, and one without words
    never. A-Z match a-z. ``items`` are the sorted ids, as strings, of the
    items found; items with a NULL id are found but not named. A NULL text has no words. Other columns are ignored,
    repeated rows are returned as often as they come, and empty tables are fine.
    """
    digest = F.xxhash64(text_col)
    texts = docs.select(F.col(id_col).alias("id"), digest.alias("digest"), words(F.col(text_col)).alias("words"))
    tests = items.select(F.col(item_id_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    # At most ``window`` different lengths; short items are looked up by their own.
    lengths = [r[0] for r in tests.where(length > 0).select(length).distinct().collect()]
    counted = docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    if not lengths:
        return counted.select(F.col("id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.array().cast("array<string>").alias("items"))
    hits = reduce(DataFrame.unionByName, [_hits(texts, tests.where(length == n), n) for n in sorted(lengths)])
    places = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    found = hits.groupBy(F.col("id").alias("hit_id"), F.col("digest").alias("hit_digest")).agg(
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    same = counted["id"].eqNullSafe(found["hit_id"]) & (counted["digest"] == found["hit_digest"])
    return counted.join(found, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", **columns) -> DataFrame:
    """``docs`` without the documents that share a window of words with an item.

    Rows that repeat the id of such a document go with it; rows with a NULL id stay.
    """
    found = benchmark_overlap(docs, items, window, id_col, **columns).where("n_hit > 0").select(id_col)
    return docs.join(found, id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])

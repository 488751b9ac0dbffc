"""Collocations: phrases whose words occur together much more often than apart.

Texts are parsed into chunks that end where three words in a row have a certain
hash, and that overlap by those three words. The same passage so gives the same
chunks wherever it stands, and each different chunk is stored once with its
frequency. Phrases are counted in those chunks only, weighted by frequency, and
belong to the chunk in which they start before its overlap with the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import work_path

LONGEST = 4  # words of the longest phrase
OVERLAP = LONGEST - 1  # words that a chunk shares with the next one
EVERY = 16  # one in so many places ends a chunk
PORTION = 1 << 21  # bytes of text handled at a time
FILTER_BITS = 26  # a filter of phrases has 2 to this power bits, whatever the number of phrases
PARTS = 16  # of a language whose best phrases are found apart

BASE = np.uint64(0x9E3779B97F4A7C15)  # any odd number
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# 0: part of a word, 1: between words, 2: between pieces of text that no phrase crosses.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?\n\x0b\x0c\r"]] = 2


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** bits powers of BASE, and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (int(BASE), pow(int(BASE), -1, 1 << 64)):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors))
    return both[0], both[1]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes, which may overlap."""
    powers, inverse = _powers(max(len(data), PORTION).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:len(data)])])
    found = (sums[ends] - sums[starts]) * inverse[starts]
    return (found ^ (found >> np.uint64(32))) * BASE


def _portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about PORTION bytes of text in ``column``."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)])
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PORTION - size, "right")) - 1)
            held.append(batch.slice(start, stop - start))
            size += ends[stop] - ends[start]
            start = stop
            if size >= PORTION:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def chunks_of(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Chunks of texts, as lower-case words joined by spaces; of each, the words that are its own, and the text's place."""
    data = LOWER[np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)]
    kind = KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(starts):
        return [], np.zeros(0, int), np.zeros(0, int)
    first = np.concatenate([[True], np.add.reduceat(kind == 2, starts)[:-1] > 0])  # of its piece

    keep = inside[1:-1]
    keep[ends] = True
    words = data[keep]
    size = ends - starts + 1
    to = np.cumsum(size) - 1
    words[to] = 0x20
    at = to - size + 1

    word = hashes(words, at, to)
    window = word.copy()
    for i in range(1, OVERLAP):
        window[:-i] = window[:-i] * BASE + word[i:]
    count = len(at)
    last = np.concatenate([np.flatnonzero(first)[1:], [count]])[np.cumsum(first) - 1]  # end of the word's piece
    cut = first | ((window >> np.uint64(40)) % np.uint64(EVERY) == 0) & (np.arange(count) + OVERLAP <= last)
    begin = np.flatnonzero(cut)
    following = np.concatenate([begin[1:], [count]])
    stop = np.where(following < last[begin], following + OVERLAP, last[begin])
    text = words.tobytes()
    lengths = np.fromiter((len(t.encode()) + 1 for t in texts), int, len(texts))
    return ([text[a:b] for a, b in zip(at[begin].tolist(), to[stop - 1].tolist())], following - begin,
            np.searchsorted(np.cumsum(lengths), starts[begin], "right"))


def parse(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, times): the different chunks of all texts (lang, text) and how often each occurs."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _portions(batches, 1):
            found, own, of = chunks_of([t or "" for t in table.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([table.column(0).take(pa.array(of)).combine_chunks(), pa.array(found, pa.binary()).cast(pa.string()),
                                              pa.array(own, pa.int32())], ["lang", "chunk", "own"])

    return docs.mapInArrow(chunks, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def phrase_counts(chunks: DataFrame, words: int, known: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n): occurrences of the phrases of so many words.

    With ``known``, a filter of phrases that are one word shorter, only phrases
    that begin and end with one of those.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _portions(batches, 1):
            text = "\n".join([*table.column(1).to_pylist(), ""]).encode()
            data = np.frombuffer(text, np.uint8)
            ends = np.flatnonzero((data == 0x20) | (data == 0x0A))
            starts = np.concatenate([[0], ends[:-1] + 1])
            last = data[ends] == 0x0A  # of its chunk
            sizes = np.diff(np.flatnonzero(last), prepend=-1)
            of = np.repeat(np.arange(len(sizes)), sizes)
            before = np.cumsum(sizes) - sizes
            place = np.arange(len(of)) - before[of]
            wanted = (place < table.column(2).to_numpy()[of]) & (place + words <= sizes[of])
            if known is not None:
                short = np.flatnonzero(place + words - 1 <= sizes[of])
                passed = np.zeros(len(of) + 1, bool)
                passed[short] = _in_filter(known, hashes(data, starts[short], ends[short + words - 2]))
                wanted &= passed[:-1] & passed[1:]
            found = np.flatnonzero(wanted)
            langs = table.column(0).combine_chunks().dictionary_encode()
            rows = pa.table({
                "lang": langs.indices.take(pa.array(of[found])),
                "phrase": pa.array([text[a:b] for a, b in zip(starts[found].tolist(), ends[found + words - 1].tolist())], pa.binary()),
                "n": table.column(3).to_numpy()[of[found]]}).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
            yield from pa.table({"lang": langs.dictionary.take(rows["lang"].combine_chunks()), "phrase": rows["phrase"].cast(pa.string()),
                                 "n": rows["n_sum"]}).to_batches()

    return chunks.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _in_filter(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    bit = found >> np.uint64(64 - FILTER_BITS)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase. Others may share it, so a filter never loses a phrase, but lets some more pass."""
    @F.arrow_udf("long")
    def place(texts: pa.Array) -> pa.Array:
        data = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode(), np.uint8)
        ends = np.flatnonzero(data == 0x0A)
        return pa.array((hashes(data, np.concatenate([[0], ends[:-1] + 1]), ends) >> np.uint64(64 - FILTER_BITS)).astype(np.int64))

    places = phrases.select(place("phrase").alias("bit"))
    bits = places.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return known


def frequent_phrases(chunks: DataFrame, least: int, path: str) -> DataFrame:
    """(lang, phrase, n, words): all phrases of up to LONGEST words that occur at least ``least`` times.

    A phrase is only counted if its parts without the first and the last word
    are frequent, which a filter of fixed size tells, and tells wrongly only by
    letting too many pass.
    """
    spark, found, known = chunks.sparkSession, [], None
    for words in range(1, LONGEST + 1):
        phrase_counts(chunks, words, known).where(F.col("n") >= least).write.parquet(f"{path}/{words}")
        found.append(spark.read.parquet(f"{path}/{words}").withColumn("words", F.lit(words)))
        if words < LONGEST:
            known = phrase_filter(found[-1])
    return reduce(DataFrame.unionByName, found)


def _first_per_lang(rows: DataFrame, order: list[Column], top: int) -> DataFrame:
    """The first rows of each language with their ``rank``; parts of a language are cut down before they meet."""
    for part in ([F.pmod(F.hash("phrase"), F.lit(PARTS))], []):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order))).where(F.col("rank") <= top)
    return rows


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, top: int = 2000,
                 absorbed: int = 80, unknown: str = "und") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words of each language.

    Case of ASCII letters is ignored. Phrases don't cross punctuation or line
    ends. ``a`` is how often a phrase occurs, ``least`` times or more, and ``n``
    the number of all words of the language. Cut in two after any of its words,
    a phrase has parts that occur ``l`` and ``r`` times; its score is the lowest
    of 2,000,000 * a / (l + r) over all cuts, a million if its parts never occur
    apart. A phrase within a longer one that occurs at least ``absorbed`` percent
    as often is left out.

    A NULL language counts as ``unknown``, a NULL text as empty. Repeated rows
    count each time. Ties are in order of the phrases' bytes. Chunks and counts
    stay under the session's checkpoint folder.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "phrases", uuid.uuid4().hex)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(unknown)).alias("lang"), F.col(text_col).alias("text"))
    parse(texts).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    phrases = frequent_phrases(chunks, least, f"{path}/phrases")

    part = lambda name, side: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(side))
    cuts = phrases.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = (cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
            .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    score = F.expr("cast(2000000 as decimal(38, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # A longer phrase never occurs more often than one between it and the shorter, so one more word is enough.
    within = phrases.where("words > 2").select("lang", "n", F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"))
    within = within.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = best.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = _first_per_lang(kept, [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

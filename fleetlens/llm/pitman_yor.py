"""A hierarchical Pitman-Yor language model of words, their predecessors and their letters.

A word is drawn from the restaurant of the word before it, whose parent is the
restaurant of all words, whose base measure spells words letter by letter.
Letters (bytes) are drawn from the restaurant of their two predecessors, whose
parent is that of the last one, whose parent is shared by all. Tables of a
restaurant are customers of its parent; how customers of each dish share tables
is drawn by Gibbs sampling. An unseen word is one event, as probable as all
spellings that training did not meet together.

Counts of all words and word pairs stay in Spark. A pair's tables depend on the
others of its context only through their number, so no task ever holds a whole
context. Counts of letter triples, at most 2**24 whatever the corpus, are what
the driver samples from.

Words and pairs are known by 64-bit hashes: odd ones are words, even ones pairs.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint, work_path

END = b""  # the token after a document's last word; no word is empty
STRENGTH = 1.0
LETTER_DISCOUNT = 0.5
SWEEPS, BURN_IN = 12, 4
PAIR_SWEEPS = 2
# Customers of a dish up to which all seatings are tabulated, and numbers that are drawn from at once.
TABULATED, DRAWN = 512, 1 << 20
# Different words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 19
# Tokens that are looked up at once, and hashes of words that each task remembers.
CHUNK, KNOWN_WORDS = 1 << 19, 1 << 20
# Words and pairs that make up at least one in so many training tokens, so there are no more of each, are sent to
# every scoring task; all others are joined.
FREQUENT_WORDS = 1 << 19


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over column ``text`` (binary) of all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text))
                if len(counts) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": counts.keys(), "n": counts.values()})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())}).astype({"n": "int64"})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Keys(dict):
    """Hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        key = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True) | 1
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def chunks(self, texts: Iterable[bytes | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """(numbers of tokens, hashes, hashes of the tokens before) of some texts at a time; the end stands before the first word."""
        sizes, found = [], []
        for text in texts:
            words = tokens(text)
            sizes.append(len(words))
            found += words
            if len(found) >= CHUNK:
                keys = self.of(found)
                yield sizes, keys, np.roll(keys, 1)
                sizes, found = [], []
        if sizes:
            keys = self.of(found)
            yield sizes, keys, np.roll(keys, 1)


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before ^ (word << 1)) & -2


def pair_counts(texts: DataFrame) -> DataFrame:
    """(before, word, n): hashes of neighbouring tokens over column ``text`` (binary) of all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Keys()
        for batch in batches:
            for _, words, before in known.chunks(batch["text"]):
                _, at, n = np.unique(_pair_key(before, words), return_index=True, return_counts=True)
                yield pd.DataFrame({"before": before[at], "word": words[at], "n": n})

    return (texts.select("text").mapInPandas(count, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


def _triples(words: list[bytes]) -> np.ndarray:
    """Each letter and word end as a number of three bytes with the two letters before it; 0 stands around words."""
    data = np.frombuffer(b"\0\0" + b"\0\0\0".join(words) + b"\0", np.uint8).astype(np.int64)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    ends = np.cumsum([len(w) + 3 for w in words]) - 1  # places of the end marks; two fillers follow each
    keep = np.ones(len(codes), bool)
    for filler in (ends[:-1] - 1, ends[:-1]):
        keep[filler] = False
    return codes[keep]


def letter_counts(words: DataFrame) -> DataFrame:
    """(code, n): letter triples over all different words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, n = np.unique(_triples(list(batch["word"])), return_counts=True)
                yield pd.DataFrame({"code": codes, "n": n})

    return words.select("word").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=4)
def _seatings(discount: float) -> np.ndarray:
    """Logarithms, by customers and tables, of the weight of all ways to share tables (generalised Stirling numbers)."""
    tables = np.arange(TABULATED + 1)
    found = np.full((TABULATED + 1, TABULATED + 1), -np.inf)
    found[0, 0] = 0
    with np.errstate(divide="ignore"):
        for n in range(TABULATED):
            joined = found[n] + np.log(np.maximum(n - discount * tables, 0))
            found[n + 1] = np.logaddexp(joined, np.append(-np.inf, found[n, :-1]))
    return found


def _many_tables(customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    """The expected number of tables besides the largest, for many customers.

    With many customers, tables come like Poisson events whose sizes add up to
    ``customers``; ``rest`` is how far those sizes are from having no bound.
    """
    low, high = np.full(len(fresh), -700.0), np.zeros(len(fresh))
    for _ in range(60):
        rest = (low + high) / 2
        more = np.log(fresh) + np.log1p(-np.exp(rest)) + (discount - 1) * rest > np.log(customers)
        low, high = np.where(more, rest, low), np.where(more, high, rest)
    return fresh / discount * -np.expm1(discount * high)


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rnd: np.random.Generator) -> np.ndarray:
    """Draw the tables of each dish, given its customers, from their distribution with all other dishes held fixed.

    Every table weighs ``fresh``, and a customer who joins one weighs those
    seated there less the discount. Beyond ``TABULATED`` customers the limit of
    this distribution for many customers is drawn from.
    """
    tables, fresh = np.minimum(customers, 1), np.maximum(fresh, 1e-300)
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, start, end in zip(sizes, starts, [*starts[1:], len(order)]):
        if 1 < n <= TABULATED:
            step = max(1, DRAWN // int(n))
            for at in range(start, end, step):
                rows = order[at:min(at + step, end)]
                weights = np.log(fresh[rows])[:, None] * np.arange(1, n + 1) + _seatings(discount)[n, 1:n + 1]
                below = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
                tables[rows] = 1 + (below[:, :-1] <= (rnd.random(len(rows)) * below[:, -1])[:, None]).sum(axis=1)
    many = np.flatnonzero(customers > TABULATED)
    if len(many):
        tables[many] = np.minimum(1 + rnd.poisson(_many_tables(customers[many], fresh[many], discount)), customers[many])
    return tables


class Letters(NamedTuple):
    """Averaged predictive probabilities: known triples in full, others as a share of their last two letters."""
    codes: np.ndarray
    direct: np.ndarray
    share: np.ndarray   # by the two letters before
    pairs: np.ndarray   # by the last two letters

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The logarithm of the probability of each word's spelling, its end included."""
        if not words:
            return np.zeros(0)
        codes = _triples(words)
        value = self.share[codes >> 8] * self.pairs[codes & 0xFFFF]
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            value = value + np.where(self.codes[at] == codes, self.direct[at], 0)
        starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        return np.add.reduceat(np.log10(value), starts)


def fit_letters(codes: np.ndarray, counts: np.ndarray, seed: int = 7) -> Letters:
    """Gibbs sampling of the letters' restaurants from counts of sorted triples."""
    d, rnd = LETTER_DISCOUNT, np.random.default_rng(seed)
    before, last = codes >> 8, codes & 0xFFFF
    single = np.arange(1 << 16) & 0xFF
    pairs, letters = np.full(1 << 16, 1 / 256), np.full(256, 1 / 256)
    opened, opened_pairs, opened_letters = np.bincount(before, minlength=1 << 16), np.zeros(256), 0
    totals = np.bincount(before, counts, 1 << 16)
    sums = [np.zeros(len(codes)), np.zeros(1 << 16), np.zeros(1 << 16)]
    for sweep in range(SWEEPS):
        tables = seat(counts, (STRENGTH + d * opened[before]) * pairs[last], d, rnd)
        opened = np.bincount(before, tables, 1 << 16)
        own = np.bincount(last, tables, 1 << 16).astype(np.int64)
        tables2 = seat(own, (STRENGTH + d * np.repeat(opened_pairs, 256)) * letters[single], d, rnd)
        opened_pairs = tables2.reshape(256, 256).sum(axis=1)
        own1 = tables2.reshape(256, 256).sum(axis=0)
        tables1 = seat(own1, np.full(256, (STRENGTH + d * opened_letters) / 256), d, rnd)
        opened_letters = tables1.sum()
        letters = (own1 - d * tables1 + (STRENGTH + d * opened_letters) / 256) / (STRENGTH + own1.sum())
        visits = own.reshape(256, 256).sum(axis=1)
        pairs = ((own - d * tables2 + np.repeat(STRENGTH + d * opened_pairs, 256) * letters[single])
                 / np.repeat(STRENGTH + visits, 256))
        if sweep >= BURN_IN:
            drawn = ((counts - d * tables) / (STRENGTH + totals[before]), (STRENGTH + d * opened) / (STRENGTH + totals), pairs)
            for total, value in zip(sums, drawn):
                total += value / (SWEEPS - BURN_IN)
    return Letters(codes, *sums)


def _spelled(words: DataFrame, letters: Letters) -> DataFrame:
    """(key, n, spelled): each word's hash, count, and the logarithm of its spelling's probability."""
    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(batch["word"])
            yield pd.DataFrame({"key": _Keys().of(found), "n": batch["n"], "spelled": letters.log10(found)})

    return words.select("word", "n").mapInPandas(spell, "key long, n long, spelled double")


def _seated(rows: DataFrame, customers: str, fresh: Column, discount: float) -> DataFrame:
    """``rows`` with ``tables``, the average number of tables that a dish's customers take in a few draws."""
    names = rows.columns

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                n = batch[customers].to_numpy()
                rnd = np.random.default_rng(zlib.crc32(batch[names].iloc[0].to_numpy().tobytes()))
                tables = sum(seat(n, batch["fresh"].to_numpy(), discount, rnd) for _ in range(BURN_IN)) / BURN_IN
                yield batch[names].assign(tables=tables)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.withColumn("fresh", fresh).mapInPandas(draw, f"{schema}, tables double")


def _discount(once: int | None, twice: int | None) -> float:
    return min(max(once / (once + 2 * (twice or 0)) if once else 0.5, 0.05), 0.95)


def _by_word(pairs: DataFrame, tables: Column) -> DataFrame:
    """(key, customers, opened): tables at which each word is served, and tables in each word's own restaurant."""
    none = F.lit(0.0)
    served = pairs.select(F.col("word").alias("key"), tables.alias("customers"), none.alias("opened"))
    own = pairs.select(F.col("before").alias("key"), none.alias("customers"), tables.alias("opened"))
    return served.union(own).groupBy("key").agg(F.sum("customers").alias("customers"), F.sum("opened").alias("opened"))


def _saved(rows: DataFrame) -> DataFrame:
    """``rows`` read back from Parquet, which takes less room than a checkpoint."""
    path = work_path(rows.sparkSession, "word-pairs", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class Model(NamedTuple):
    """Logarithms of probabilities.

    A word costs its ``chance`` and, as the context of the next one, its
    ``backoff``; a pair met in training adds its ``gain``.
    """
    words: DataFrame    # key, n, chance, backoff
    pairs: DataFrame    # key, n, gain
    unseen: float
    total: int
    different: int


def fit(texts: DataFrame) -> Model:
    """Learn from column ``text`` (binary) of all rows."""
    spark = texts.sparkSession
    counts = checkpoint(word_counts(texts))
    total, different = (v or 0 for v in counts.agg(F.sum("n"), F.count("*")).first())
    triples = sorted(map(tuple, letter_counts(counts).collect()))
    letters = fit_letters(*np.array(triples, np.int64).reshape(-1, 2).T)
    words = checkpoint(_spelled(counts, letters))

    pairs = _saved(pair_counts(texts))
    d = _discount(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    # A pair met once has one table in every draw, so only the others are seated.
    least = checkpoint(_by_word(pairs, F.lit(1.0)))
    seated = pairs.where("n > 1").withColumn("tables", F.lit(1.0))

    def with_chances(rows: DataFrame) -> DataFrame:
        of_word = served.select(F.col("key").alias("word"), "chance")
        of_context = served.select(F.col("key").alias("before"), (F.lit(STRENGTH) + F.lit(d) * F.col("opened")).alias("fresh_tables"))
        return rows.join(of_word, "word").join(of_context, "before").withColumn(
            "fresh", F.col("fresh_tables") * F.pow(F.lit(10.0), "chance"))

    for sweep in range(PAIR_SWEEPS + 1):
        shared = least if sweep == 0 else (least.union(_by_word(seated, F.col("tables") - 1)).groupBy("key")
                                           .agg(F.sum("customers").alias("customers"), F.sum("opened").alias("opened")))
        served = checkpoint(words.join(shared, "key").withColumn("customers", F.round("customers").cast("long")))
        own = _discount(*served.agg(F.count_if(F.col("customers") == 1), F.count_if(F.col("customers") == 2)).first())
        likely = F.pow(F.lit(10.0), F.greatest("spelled", F.lit(-300.0)))
        served = checkpoint(_seated(served, "customers", F.lit(STRENGTH + own * different) * likely, own))
        customers, opened, spelled = (v or 0 for v in served.agg(F.sum("customers"), F.sum("tables"), F.sum(likely)).first())
        new_words = STRENGTH + own * opened
        served = served.withColumn("chance", F.log10(
            (F.col("customers") - F.lit(own) * F.col("tables") + F.lit(new_words) * likely) / F.lit(STRENGTH + customers)))
        if sweep < PAIR_SWEEPS:
            ready = with_chances(seated.select("before", "word", "n")).select("before", "word", "n", "fresh")
            seated = checkpoint(_seated(ready, "n", F.col("fresh"), d).select("before", "word", "n", "tables"))

    every = pairs.where("n = 1").withColumn("tables", F.lit(1.0)).union(seated)
    gain = F.log10(1 + (F.col("n") - F.lit(d) * F.col("tables")) / F.col("fresh"))
    key = F.col("before").bitwiseXOR(F.shiftleft("word", 1)).bitwiseAND(F.lit(-2).cast("long"))
    backoff = F.log10((F.lit(STRENGTH) + F.lit(d) * F.col("opened")) / (F.lit(STRENGTH) + F.col("n")))
    return Model(served.select("key", "n", "chance", backoff.alias("backoff")),
                 with_chances(every).select(key.alias("key"), "n", gain.alias("gain")),
                 float(np.log10(new_words * max(1 - spelled, 1e-9) / (STRENGTH + customers))), total, different)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``, learnt from ``training``.

    ``score`` is the log10 probability of a text's words and end, each after the
    word before it, and ``-score / n_tokens`` the logarithm of its perplexity.
    ``base_score`` is that of word frequencies with one added to each count.
    Both take a word that is not in training as one event, "unseen".
    ``n_known`` tokens occur in training. A NULL text is empty, repeated rows are
    scored each, and other columns are ignored. Without training rows every word
    is unseen.
    """
    model = fit(training.select(F.col(text_col).cast("binary").alias("text")))
    known = _saved(model.words.select("key", "n", (F.col("chance") + F.col("backoff")).alias("value"))
                       .union(model.pairs.select("key", "n", "gain")))
    top = known.where(F.col("n") >= model.total / FREQUENT_WORDS).toPandas().sort_values("key")
    is_word = top["key"].to_numpy() & 1
    frequent = docs.sparkSession.sparkContext.broadcast((
        top["key"].to_numpy(), is_word, is_word * np.log10(top["n"].to_numpy() + 1.0), top["value"].to_numpy()))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top_keys, *values = frequent.value
        hashes, row = _Keys(), TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for sizes, words, before in hashes.chunks(batch["text"]):
                texts = len(sizes)
                keys = np.concatenate([words, _pair_key(before, words)])
                order = np.argsort(keys, kind="stable")
                keys, at = keys[order], np.tile(np.repeat(np.arange(texts), sizes), 2)[order]
                first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (at[1:] != at[:-1])))
                times = np.diff(np.append(first, len(keys)))
                keys, at = keys[first], at[first]
                place = np.searchsorted(top_keys, keys)
                hit = np.append(top_keys, 0)[place] == keys
                hit &= place < len(top_keys)
                sums = [np.bincount(at[hit], times[hit] * v[place[hit]], texts) for v in values]
                # These rows count no token, so it does not matter what their keys meet; they spread evenly.
                yield pd.DataFrame({"row": row + np.arange(texts), "key": row + np.arange(texts), "times": 0,
                                    "id": batch["id"].iloc[done:done + texts].to_numpy(), "n_tokens": sizes,
                                    "n_known": sums[0].astype(np.int64), "base": sums[1], "score": sums[2]})
                yield pd.DataFrame({"row": row + at[~hit], "key": keys[~hit], "times": times[~hit], "id": None,
                                    "n_tokens": 0, "n_known": 0, "base": 0.0, "score": 0.0})
                done += texts
                row += texts

    id_type = docs.schema[id_col].dataType.simpleString()
    events = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInPandas(
        look_up, "row long, key long, times long, id string, n_tokens long, n_known long, base double, score double")
    text = F.when(F.col("n_tokens") > 0, F.struct("id", "n_tokens", "n_known", "base", "score"))
    met = events.select("row", "key", "times", text.alias("text")).join(known, "key", "left")
    words = F.when(F.col("key").bitwiseAND(F.lit(1).cast("long")) == 1, F.col("times")).otherwise(0)
    sums = met.groupBy("row").agg(
        F.max("text.id").cast(id_type).alias(id_col), F.sum("text.n_tokens").alias("n_tokens"),
        (F.sum("text.n_known") + F.sum(F.when(F.col("n").isNotNull(), words).otherwise(0))).alias("n_known"),
        (F.sum("text.base") + F.sum(words * F.log10(F.coalesce("n", F.lit(0)) + F.lit(1.0)))).alias("base"),
        (F.sum("text.score") + F.sum(F.coalesce(F.col("times") * F.col("value"), words * F.lit(model.unseen)))).alias("score"))
    return sums.select(id_col, "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(model.total + model.different + 1)))).alias("base_score"),
                       "score")

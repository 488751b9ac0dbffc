"""Token counts of texts, without their token ids.

A tokenizer splits a text into pre-tokens, such as words, before it looks for
tokens in each of them. Pre-tokens repeat a lot, so each different one is
tokenized once for the whole collection, and a text's count is the sum over its
pre-tokens.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import work_path

# Pre-tokens that make up more than one part in COMMON of all are sent to every task: fewer than COMMON.
COMMON = 1 << 20
# Words each task remembers, and different ones it counts before it passes them on.
KNOWN_WORDS = 1 << 18
COUNTED = 1 << 19
# Last letter of the Latin blocks, which every Unicode version classes alike.
LAST_LATIN = "\u024f"
# White space to Python's split(), but not to tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"

_splitters: dict[str, "Splitter"] = {}


class Splitter:
    """Splits texts into pre-tokens: words, and the punctuation after them.

    ``path`` names a file of the tokenizers library whose tokenizer drops white
    space and never joins letters and punctuation. Others are an error.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        joined, *apart = [e.tokens for e in self.tokenizer.encode_batch(["a b. c", "a", "b", ".", "c"], add_special_tokens=False)]
        if joined != sum(apart, []) or any(t.split() != [t] for t in self.added):
            raise ValueError(f"{path}: tokens of this tokenizer depend on white space")

    def tokens(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def words(self, text: str) -> list[str]:
        return text.split(" ") if any(c in text for c in SEPARATORS) else text.split()

    def pre_tokens(self, word: str) -> tuple[str, ...]:
        """A word's letters and the punctuation after them, or the whole word when it may hold an added token."""
        letters = word.rstrip(punctuation)
        if letters == word or not letters or not letters[-1].lower().isalpha() or letters[-1] > LAST_LATIN or any(t in word for t in self.added):
            return (word,)
        return letters, word[len(letters):]


def _splitter(path: str) -> Splitter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _splitters.get(path) or _splitters.setdefault(path, Splitter(path))


def pre_token_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """(piece, times, tokens): each different pre-token of all texts, its occurrences and its number of tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, words = _splitter(tokenizer_path), Counter()

        def batch() -> pa.RecordBatch:
            pieces = Counter()
            for word, times in words.items():
                for piece in splitter.pre_tokens(word):
                    pieces[piece] += times
            return pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.string()), pa.array(pieces.values(), pa.int64())],
                                              ["piece", "times"])

        for found in batches:
            for text in found.column(0).to_pylist():
                words.update(splitter.words(text or ""))
                if len(words) >= COUNTED:
                    yield batch()
                    words.clear()
        yield batch()

    @F.arrow_udf("int")
    def tokens(pieces: pa.Array) -> pa.Array:
        return pa.array(_splitter(tokenizer_path).tokens(pieces.to_pylist()), pa.int32())

    pieces = texts.mapInArrow(count, "piece string, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    return pieces.select("piece", "times", tokens("piece").alias("tokens"))


def _frequencies(text: Column, tokenizer_path: str, common: dict[str, int]) -> Column:
    """Of each text: the tokens of its common pre-tokens, and the others with how often they occur."""
    known: dict[str, int] = {}  # words of common pre-tokens

    @F.arrow_udf("struct<counted: long, rest: array<struct<piece: string, times: int>>>")
    def split(texts: pa.Array) -> pa.Array:
        splitter = _splitter(tokenizer_path)
        sums, ends, pieces, often = [], [0], [], []
        for text in texts.to_pylist():
            counted, rest = 0, Counter()
            for word, times in Counter(splitter.words(text or "")).items():
                tokens = known.get(word)
                if tokens is None:
                    parts = splitter.pre_tokens(word)
                    missing = [p for p in parts if p not in common]
                    tokens = sum(common[p] for p in parts if p in common)
                    for piece in missing:
                        rest[piece] += times
                    if not missing and len(known) < KNOWN_WORDS:
                        known[word] = tokens
                counted += tokens * times
            sums.append(counted)
            pieces += rest.keys()
            often += rest.values()
            ends.append(len(pieces))
        rest = pa.StructArray.from_arrays([pa.array(pieces, pa.string()), pa.array(often, pa.int32())], ["piece", "times"])
        return pa.StructArray.from_arrays([pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                                          ["counted", "rest"])

    return split(text)


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens): each text's length in UTF-8 and in tokens, by a file of the tokenizers library.

    No begin, end or padding tokens are counted, and nothing is truncated. Added
    tokens that a text spells out count as the tokenizer has it. A NULL text
    counts as empty, with no tokens. Rows that repeat, or share an id, each have
    a row in the result. Every executor must be able to read ``tokenizer_path``,
    whose tokenizer must fit ``Splitter``.

    Pre-tokens that are common in the collection are summed while a text is read;
    only the rare ones are joined to their counts. The table of pre-tokens stays
    under the session's checkpoint folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    path = work_path(spark, "pre-tokens", uuid.uuid4().hex)
    pre_token_counts(rows.select("text"), tokenizer_path).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("times")).first()[0] or 0
    common = counts.where(F.col("times") > total / COMMON).select("piece", "tokens").toPandas()
    known = dict(zip(common["piece"], common["tokens"].tolist()))

    texts = rows.select("id", F.xxhash64("text").alias("hash"), F.octet_length("text").cast("long").alias("n_bytes"),
                        _frequencies(F.col("text"), tokenizer_path, known).alias("found"))
    rare = texts.select("id", "hash", "n_bytes", "found.counted", F.posexplode_outer("found.rest").alias("place", "item"))
    first = F.coalesce("place", F.lit(0)) == 0  # the row that also carries what a text has once
    # Texts without rare pre-tokens get a piece that no text has, each another, so that they don't meet in one task.
    piece = F.coalesce("item.piece", F.concat(F.lit("\0"), F.col("hash").cast("string")))
    rare = rare.select("id", "hash", F.when(first, F.col("n_bytes")).alias("n_bytes"), F.when(first, F.col("counted")).alias("counted"),
                       piece.alias("piece"), F.col("item.times").alias("n"))
    joined = rare.join(counts.select("piece", "tokens"), "piece", "left")
    # Rows of equal id and text are summed together, and then divided and repeated again.
    sums = joined.groupBy("id", "hash").agg(
        F.max("n_bytes").alias("n_bytes"), F.count("counted").cast("int").alias("rows"),
        F.sum(F.coalesce("counted", F.lit(0)) + F.coalesce(F.col("n") * F.col("tokens"), F.lit(0))).alias("sum"))
    return sums.select(F.col("id").alias(id_col), "n_bytes", F.expr("sum div rows").alias("n_tokens"),
                       F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("col")

"""Token ids of documents in ORC files.

Documents are in ascending order of their ids unless another order is asked
for. Each file then holds a range of ids, so a reader that looks for some
documents skips files and stripes by their minimum and maximum id. In any order
it skips row groups by the Bloom filter on the id. Token ids are an integer
column, which ORC run-length encodes, and stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Encoded pieces that each Python worker remembers, those inside of others, and the longest worth remembering.
KNOWN_PIECES, KNOWN_INNER = 1 << 20, 1 << 17
LONGEST_KNOWN = 64
# Letters of the Latin blocks, which every Unicode version classes alike.
LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)")
# What byte-level BPE writes for those UTF-8 bytes of such letters that are no printable Latin-1 characters.
UNPRINTABLE = {b: 162 + b for b in range(128, 161)} | {173: 323}
# ORC layout: documents per row group and bytes per stripe.
ROW_GROUP = 1000
STRIPE_BYTES = 16 << 20

_encoders: dict[str, "_Encoder"] = {}


class _Recent(dict):
    """Values that ``make`` finds for keys. When it is full, the half that was not asked for lately is dropped."""

    def __init__(self, make: Callable[[str], bytes], size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_KNOWN:
            if len(self) >= self.size // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class _Encoder:
    """Ids (32-bit little-endian bytes) of texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        split = self.tokenizer.pre_tokenizer
        self.splits_words = (self.tokenizer.normalizer is None and isinstance(split, ByteLevel)
                             and split.use_regex and not split.add_prefix_space)
        self.pieces = _Recent(self.piece, KNOWN_PIECES)  # after a single space
        self.inner = _Recent(self.run, KNOWN_INNER)      # after another character

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, letters: str, space: str = "") -> bytes:
        """Ids of Latin letters, which the tokenizer would not split before it looks for tokens."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(UNPRINTABLE)
        return array("I", [token.id for token in self.model.tokenize(space + letters)]).tobytes()

    def run(self, run: str) -> bytes:
        """Ids of Latin letters, or of other characters without the letter "a" that may follow them.

        White space is split in another way before a letter than at the end.
        """
        if LATIN.match(run):
            return self.word(run)
        return self.whole(run)[:-4] if run[-1] == "a" else self.whole(run)

    def piece(self, piece: str) -> bytes:
        """Ids of a piece and the space before it.

        No token spans a letter and another character after it, or before it
        unless that is a space or an apostrophe. So words are shared by all
        pieces that hold them.
        """
        if self.splits_words and LATIN.fullmatch(piece):
            return self.word(piece, "Ġ")
        if not piece or piece[0].isspace():
            raise KeyError(piece)
        other, *runs = LATIN.split(piece)  # letters are at every second place
        others = other + "".join(runs[1::2])
        if not self.splits_words or "'" in others or not others.isascii():
            return self.whole(" " + piece)
        runs[1:-1:2] = [run + "a" for run in runs[1:-1:2]]
        first = self.run(f" {other}a" if runs else f" {other}") if other else self.pieces[runs.pop(0)]
        return first + b"".join(self.inner[run] for run in runs if run)

    def text(self, text: str) -> bytes:
        """Ids of a text, the same as when it is encoded at once.

        Byte-level BPE never merges across a space that another character
        follows, so the pieces between such spaces can be encoded, and
        remembered, on their own. Other white space in a row is left to the
        tokenizer, and so are texts with one of its added tokens, which it
        finds before it splits anything.
        """
        if any(token in text for token in self.added):
            return self.whole(text)
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.pieces.__getitem__, rest))
        except KeyError:
            return self.whole(text)


def token_ids(text: Column, tokenizer_path: str, end_id: int | None) -> Column:
    """Token ids of a text (array of int) with ``end_id`` appended; NULL counts as empty.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library
    that every executor can read.
    """
    tail = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(tokenizer_path) or _encoders.setdefault(tokenizer_path, _Encoder(tokenizer_path))
        ids = [encoder.text(t.as_py() or "") + tail for t in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text", order: Sequence[Column] = ()) -> None:
    """Encode every text and write (id, row, n_tokens, tokens) as ORC files in ascending order of ``order``, or else of the id.

    ``row`` ascends over all files; rows of equal order are sorted by id and
    text, and NULL comes first. The number of files is the session's number of shuffle
    partitions. A folder that exists is an error.
    """
    places = {f"_place{i}": column for i, column in enumerate(order)}
    ordered = (docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"), *(c.alias(n) for n, c in places.items()))
               .repartitionByRange(*(places or [id_col])).sortWithinPartitions(*places, id_col, "_text"))
    encoded = ordered.select(id_col, F.monotonically_increasing_id().alias("row"),
                             token_ids(F.col("_text"), tokenizer_path, end_id).alias("tokens"))
    (encoded.select(id_col, "row", F.size("tokens").alias("n_tokens"), "tokens").write
     .option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES).option("orc.create.index", "true")
     .option("orc.row.index.stride", ROW_GROUP).option("orc.bloom.filter.columns", id_col).orc(path))


def _crc32(tokens: Column) -> Column:
    @F.arrow_udf("long")
    def of(lists: pa.Array) -> pa.Array:
        ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
        at = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64())

    return of(tokens)


def token_index(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in token files.

    ``start`` is the number of ids before the document's first one over all
    files; ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit
    numbers. Starts are summed within each file and offset by the sums of the
    files before it, which only reads their column of lengths.
    """
    part = F.shiftright("row", 33).alias("part")  # the file's place, as monotonically_increasing_id() numbers rows
    sums = files.groupBy(part).agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = files.select(part, "row", id_col, "n_tokens", _crc32(F.col("tokens")).alias("ids_crc32"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(offsets, "part")
            .select(id_col, (F.col("offset") + F.col("within")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"))

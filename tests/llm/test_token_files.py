import os
import struct
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import token_files as tf


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ENCODER = tf._Encoder(tokenizer_path())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t  'sS1²é.,<|ab世😀", max_size=40))
def test_pieces_give_the_ids_of_the_whole_text(text):
    assert ENCODER.text(text) == ENCODER.whole(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="aZéßÀɏɐªж\u0301's_.,-\n\x1c1²×", max_size=8), max_size=6))
def test_runs_of_letters_give_the_ids_of_the_whole_text(pieces):
    text = " ".join(pieces)
    assert ENCODER.text(text) == ENCODER.whole(text)


def test_every_latin_letter():
    for letter in map(chr, range(0xA0, 0x260)):
        text = f"a {letter} b{letter}c.\n{letter}d"
        assert ENCODER.text(text) == ENCODER.whole(text)


def test_new_words_do_not_take_a_call_for_a_whole_text_each():
    calls = []

    class Counted(tf._Encoder):
        def whole(self, text):
            calls.append(text)
            return super().whole(text)

    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    text = " ".join(f"{w} {w}, {w}.\n{w.title()}" for w in words)
    assert Counted(tokenizer_path()).text(text) == ENCODER.whole(text)
    assert len(calls) < 10


def test_a_full_memory_keeps_what_was_asked_for_lately():
    made = []
    known = tf._Recent(lambda key: made.append(key) or key.encode(), size=10)
    for i in range(100):
        assert known["often"] == b"often" and known[str(i)] == str(i).encode()
        assert len(known) + len(known.older) <= 10
    assert made.count("often") == 1


def test_special_strings_and_runs_of_spaces():
    for text in ("a <|endoftext|> b", "<|endoftext|>", " a", "  a", "a  b", "a \n b", "a ", " ", "it's we'll 10 000"):
        assert ENCODER.text(text) == ENCODER.whole(text)


def test_added_token_after_a_space_stays_whole():
    for text in ("a <|endoftext|>", "a <|endoftext|>, b", "the <|endoftext|>. <|endoftext|>"):
        assert tf._Encoder(tokenizer_path()).text(text) == ENCODER.whole(text)


def test_round_trip_through_files(spark, scratch):
    texts = [(7, "some text"), (3, None), (5, ""), (None, "no id"), (5, "again, the same id"), (5, ""),
             (2**40, "long " * 5000)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, row int, tokens string")
    tf.write_token_files(docs.repartition(3), f"{scratch}/tokens", tokenizer_path(), end_id=2)
    files = spark.read.orc(f"{scratch}/tokens")
    want, start = [], 0
    for i, t in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*ENCODER.tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert [tuple(r) for r in tf.token_index(files).orderBy("start").collect()] == want
    assert ENCODER.tokenizer.decode(files.where("doc_id = 7").first().tokens[:-1]) == "some text"


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tf.write_token_files(docs, f"{scratch}/tokens", tokenizer_path())
    assert tf.token_index(spark.read.orc(f"{scratch}/tokens")).count() == 0

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import token_counts as tc


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


SPLITTER = tc.Splitter(path("word_bpe_49k.json"))


def by_pieces(text: str) -> int:
    return sum(sum(SPLITTER.tokens(list(SPLITTER.pre_tokens(w)))) for w in SPLITTER.words(text))


@settings(max_examples=1000, deadline=None)
@given(text=st.text(alphabet=" \n\t\r\x0b\x1c\x85 'sS1²éÉİJ̌́.,<|>ab世한ᄒ😀ß", max_size=40) | st.text(max_size=20))
def test_pieces_count_as_the_whole_text(text):
    assert [by_pieces(text)] == SPLITTER.tokens([text])


def test_added_tokens_spelled_out():
    for text in ("<|endoftext|>", "a <|endoftext|>b", "a<|endoftext|><|endoftext|> <|startoftext|>", "<|ENDOFTEXT|>", "a<|endoftext|>."):
        assert [by_pieces(text)] == SPLITTER.tokens([text])


def test_tokenizer_that_keeps_white_space_is_an_error():
    with pytest.raises(ValueError, match="white space"):
        tc.Splitter(path("byte_bpe_50k.json"))


@pytest.mark.parametrize("common", [1, 20, 1 << 20])
def test_counts_equal_the_tokenizers(spark, monkeypatch, common):
    # With a low bound all pre-tokens are joined, with a high one none.
    monkeypatch.setattr(tc, "COMMON", common)
    texts = [(7, "Some text, some TEXT"), (3, None), (5, ""), (None, "no id"), (5, "again, the same id"), (5, ""), (5, ""),
             (8, "one two <|endoftext|> three"), (9, " \n "), (2**40, "long words " * 5000), (7, "Some text, some TEXT")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, n_tokens int, piece string")
    found = tc.token_counts(docs.repartition(3), path("word_bpe_49k.json"))
    want = Counter((i, len((t or "").encode()), *SPLITTER.tokens([t or ""])) for i, t in texts)
    assert Counter(map(tuple, found.collect())) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tc.token_counts(docs, path("word_bpe_49k.json")).count() == 0

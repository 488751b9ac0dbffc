import random

from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import multiset_hash as mh

LINES = st.lists(st.text(alphabet="abcdefé ", max_size=40).map(str.encode), min_size=1, max_size=6)


@given(LINES, st.randoms())
def test_order_does_not_matter_but_content_does(lines, rnd):
    mixed = rnd.sample(lines, len(lines))
    assert mh.text_vector(b"\n".join(lines)) == mh.text_vector(b"\n".join(mixed))
    assert mh.text_vector(b"\n".join(lines)) != mh.text_vector(b"\n".join([*lines, b"more"]))
    assert mh.text_vector(b"\n".join(lines)) != mh.text_vector(b"\n".join([lines[0] + b"x", *lines[1:]]))


@given(LINES, LINES)
def test_inserting_and_deleting_paragraphs(a, b):
    left, right, both = (mh.text_vector(b"\n".join(x)) for x in (a, b, a + b))
    assert mh.combine(left, right) == both
    assert mh.combine(both, right, -1) == left


def test_blocks_add_up(monkeypatch):
    text = b"\n".join(b"paragraph %d of a text" % i for i in range(100))
    whole = mh.text_vector(text)
    monkeypatch.setattr(mh, "BLOCK", 50)
    assert mh.text_vector(text) == whole


def test_likeness_follows_shared_text():
    rnd = random.Random(2)
    make = lambda: "".join(rnd.choice("abcdefghij klmnop\n") for _ in range(4000)).encode()
    for share in (0.25, 0.5, 0.9):
        errors = []
        for _ in range(30):
            a, b = make(), make()
            cut = int(len(a) * share)
            errors.append(mh.likeness_of(mh.text_vector(a), mh.text_vector(a[:cut] + b[cut:])) - share)
        assert abs(sum(errors) / 30) < 0.07 and max(map(abs, errors)) < 0.4
    assert mh.likeness_of(mh.text_vector(b""), mh.text_vector(make())) == 0


def test_likeness_of_long_padded_texts():
    whole, half = mh.text_vector(b" " * 40_000), mh.text_vector(b" " * 20_000)
    assert mh.likeness_of(whole, half) > 0.99


def test_columns(spark):
    df = spark.createDataFrame([("a\nb", "b\na"), (None, ""), ("one", "two")], "text string, fingerprint string")
    df = df.withColumns({"x": mh.fingerprint(df.text), "y": mh.fingerprint(df.fingerprint)})
    assert [r[0] for r in df.select(mh.likeness(df.x, df.y)).collect()][:2] == [1, 1]

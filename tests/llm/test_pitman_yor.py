import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import pitman_yor as py


def letters_of(words):
    codes, counts = np.unique(py._triples(words), return_counts=True)
    return py.fit_letters(codes, counts)


def test_letter_probabilities_add_up_to_one():
    model = letters_of([b"the", b"then", b"\xc3\xa9t\xc3\xa9", b"", b"a"])
    for a, b in ((0, 0), (0, ord("t")), (ord("t"), ord("h")), (9, 9)):
        codes = (a << 16 | b << 8) + np.arange(256)
        known = dict(zip(model.codes, model.direct))
        assert sum(model.share[a << 8 | b] * model.pairs[c & 0xFFFF] + known.get(c, 0) for c in codes) == pytest.approx(1)


def test_spelling_is_a_product_over_letters():
    model, words = letters_of([b"the", b"then", b"tea"]), [b"the", b"", b"eat", b"x"]
    assert model.log10(words) == pytest.approx([model.log10([w])[0] for w in words])
    assert model.log10([b"then"])[0] > model.log10([b"nxqz"])[0]


def test_tables_stay_between_one_and_the_customers():
    rnd = np.random.default_rng(1)
    n = np.array([0, 1, 2, 50, 100_000])
    drawn = np.array([py.seat(n, np.full(5, 2.0), 0.5, rnd) for _ in range(50)])
    assert (drawn <= n).all() and (drawn[:, 1:] >= 1).all()
    assert drawn[:, 2].mean() == pytest.approx(1 + 2 / 2.5, abs=0.2)


def all_seatings(customers, fresh, discount, seated=()):
    """(tables, weight) of every way to seat customers one after another."""
    if customers == 0:
        yield len(seated), 1.0
        return
    for i, size in enumerate(seated):
        for tables, weight in all_seatings(customers - 1, fresh, discount, (*seated[:i], size + 1, *seated[i + 1:])):
            yield tables, weight * (size - discount)
    for tables, weight in all_seatings(customers - 1, fresh, discount, (*seated, 1)):
        yield tables, weight * fresh


@pytest.mark.parametrize("customers, fresh, discount", [(2, 2.0, 0.5), (5, 0.3, 0.2), (8, 1.5, 0.8), (8, 20.0, 0.5)])
def test_tables_are_drawn_as_often_as_enumeration_says(customers, fresh, discount):
    want = np.zeros(customers + 1)
    for tables, weight in all_seatings(customers, fresh, discount):
        want[tables] += weight
    drawn = py.seat(np.full(40_000, customers), np.full(40_000, fresh), discount, np.random.default_rng(3))
    assert np.bincount(drawn, minlength=customers + 1) / 40_000 == pytest.approx(want / want.sum(), abs=0.015)


@pytest.mark.parametrize("fresh, discount", [(0.01, 0.5), (5.0, 0.8), (20.0, 0.7), (100.0, 0.5), (500.0, 0.3)])
def test_the_limit_for_many_customers_continues_the_table(fresh, discount):
    n, tables = py.TABULATED, np.arange(1, py.TABULATED + 1)
    weights = tables * np.log(fresh) + py._seatings(discount)[n, 1:]
    exact = np.average(tables, weights=np.exp(weights - weights.max()))
    assert 1 + py._many_tables(np.array([n]), np.array([fresh]), discount)[0] == pytest.approx(exact, rel=0.02)


@pytest.mark.parametrize("frequent", [20, 1 << 19])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(py, "FREQUENT_WORDS", frequent)
    rnd = random.Random(1)
    parts = ["ba", "de", "ni", "to", "É"]
    say = lambda: " ".join("".join(rnd.choices(parts, [27, 9, 3, 1, 1])[0] for _ in range(min(4, int(rnd.expovariate(0.7)) + 1))) for _ in range(30))
    train, held = [say() for _ in range(60)] + [None], [say() for _ in range(20)] + [None, "", "Ba ba zzz"]
    schema = "doc_id long, text string, n long, row string"
    frame = lambda texts: spark.createDataFrame([(i % 20, t, 1, "x") for i, t in enumerate(texts)], schema)
    got = py.score_texts(frame(held), frame(train)).collect()
    split = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for t in train for w in split(t))
    total = counts.total()
    want = sorted((i % 20, len(split(t)), sum(w in counts for w in split(t)),
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split(t)), 6)) for i, t in enumerate(held))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    if frequent == 20:
        assert py.score_texts(frame(held), frame(train).limit(0)).count() == len(held)
        assert py.score_texts(frame(held).limit(0), frame(train)).count() == 0


def test_word_order_counts(spark):
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = frame(["the cat sat on the mat", "the dog sat on the rug", "a cat sat on a rug"] * 5)
    told, shuffled = (r.score for r in py.score_texts(frame(["the cat sat on the rug", "rug the on cat the sat"]), training)
                      .orderBy("doc_id").collect())
    assert told > shuffled + 3


def test_followers_of_each_word_add_up_to_one(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices("abcdefgh", range(1, 9), k=20)).encode() for _ in range(30)]
    model = py.fit(spark.createDataFrame([(t,) for t in texts], "text binary"))
    words, gains = {r.key: r for r in model.words.collect()}, {r.key: r.gain for r in model.pairs.collect()}
    keys = np.array(list(words))
    for before in keys:
        after = sum(10 ** (words[k].chance + gains.get(p, 0)) for k, p in zip(keys, py._pair_key(before, keys)))
        assert 10 ** words[before].backoff * (after + 10 ** model.unseen) == pytest.approx(1)

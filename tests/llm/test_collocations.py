import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import collocations as co


def pieces(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [re.findall(r"[^ \t]+", p) for p in re.split(r"[.,;:!?\n\x0b\x0c\r]", text)]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet="aAbéÉ \t.\n\r世", max_size=60) | st.none(), max_size=5))
def test_phrases_start_in_one_chunk_each(texts):
    found, own, of = co.chunks_of([t or "" for t in texts])
    got = Counter()
    for chunk, n, at in zip(found, own, of):
        words = chunk.decode().split(" ")
        got.update((int(at), *words[i:i + size]) for i in range(n) for size in range(1, 5) if i + size <= len(words))
    want = Counter((at, *p[i:i + size]) for at, t in enumerate(texts) for p in pieces(t)
                   for size in range(1, 5) for i in range(len(p) - size + 1))
    assert got == want


def by_loops(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for p in pieces(text):
            totals[lang] += len(p)
            counts.update((lang, *p[i:i + size]) for size in range(1, 5) for i in range(len(p) - size + 1))
    phrases = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in phrases.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = (lang, *words[i:i + size])
                longer[key] = max(longer[key], a)
    out = []
    for (lang, *words), a in phrases.items():
        if 100 * longer[(lang, *words)] < 80 * a:
            score, k = min((2_000_000 * a // (counts[(lang, *words[:k])] + counts[(lang, *words[k:])]), k) for k in range(1, len(words)))
            out.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    ranked, places = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        places[lang] += 1
        if places[lang] <= top:
            ranked.append((lang, places[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("top", [7, 1000])
def test_equals_plain_loops(spark, top):
    rnd = random.Random(5)
    words = ["New", "york", "of", "the", "a", "é", "世界", "Zoo", "it's", "x-y"]
    sentence = lambda: " ".join(rnd.choices(words, weights=range(10, 0, -1), k=rnd.randint(1, 30))) + rnd.choice([". ", ",", "\n", "  ", "\t"])
    rows = [(rnd.choice(["en", "en", "de", None, "und", ""]), "".join(sentence() for _ in range(rnd.randint(0, 12)))) for _ in range(150)]
    rows += [("en", None), (None, ""), ("fr", "only once"), ("en", "the same words again and again " * 3000)] + [rows[0]] * 40
    docs = spark.createDataFrame([(r[1], r[0], 1, "p") for r in rows], "text string, lang string, n int, phrase string").repartition(5)
    assert sorted(map(tuple, co.collocations(docs, least=5, top=top).collect())) == sorted(by_loops(rows, 5, top))


def test_filter_knows_all_its_phrases(spark):
    phrases = [f"word{i} é{i}" for i in range(5000)]
    known = co.phrase_filter(spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    text = lambda p: np.frombuffer(p.encode(), np.uint8)
    passes = lambda p: co._in_filter(known, co.hashes(text(p), np.array([0]), np.array([len(text(p))])))[0]
    assert all(map(passes, phrases)) and sum(passes(p + "x") for p in phrases) < 50


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []

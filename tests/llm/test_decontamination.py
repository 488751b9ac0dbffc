import random
import re

from fleetlens.llm import decontamination as dc


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_overlap(text, items, window):
    own, hit, found = plain_words(text), set(), set()
    for item, other in items:
        theirs = plain_words(other)
        n = min(len(theirs), window)
        grams = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_matches_comparison_of_all_windows(spark, monkeypatch):
    rnd = random.Random(1)
    say = lambda n: " ".join(rnd.choice(["a", "B", "the", "É", "é", "x1", "Of,", "--", "zu\n"]) for _ in range(n))
    items = [(i, say(rnd.choice([1, 4, 7, 9, 10, 11, 25, 40]))) for i in range(30)] + [(3, "a b c"), (90, None), (91, " - ")]
    texts = []
    for _ in range(150):
        cut = (rnd.choice(items)[1] or "").split(" ")
        at = rnd.randrange(len(cut))
        texts.append(f"{say(rnd.randrange(30))} {' '.join(cut[at:at + rnd.randrange(8, 20)]).swapcase()} {say(rnd.randrange(9))}")
    texts += [None, "", "...", "a", texts[0]]
    rows = [(i % 152, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, hash int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for window, block in ((10, 200_000), (6, 40)):
        monkeypatch.setattr(dc, "BROADCAST_ROWS", block)
        got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in dc.benchmark_overlap(docs, tests, window).collect())
        assert got == sorted((i, *plain_overlap(t, items, window)) for i, t, *_ in rows)


def test_drop_contaminated_and_empty_tables(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"so, {passage.upper()}!", "a"), (2, passage[:50], "b"), (None, passage, "c"), (3, None, "d")],
                                 "doc_id long, text string, _hit_id string")
    tests = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = dc.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, 2, 3}
    assert dc.benchmark_overlap(docs, tests.limit(0)).count() == 4
    assert dc.benchmark_overlap(docs.limit(0), tests).count() == 0

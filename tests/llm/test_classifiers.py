import random

import pytest

from fleetlens.llm import quality, toxicity

RND = random.Random(5)
PARTS = ["ba", "de", "ni", "to", "ru", "la", "so"]


def plain(n):
    return ["".join(RND.choice(PARTS) for _ in range(RND.randrange(1, 4))) for _ in range(n)]


def toxic_text(insult):
    words = plain(40)
    words[RND.randrange(40)] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def toxic_model():
    # Invented insults stand for the words that labels mark.
    texts = [toxic_text(RND.choice(["grumblefink", "Snotwaffle!"])) for _ in range(300)] + [" ".join(plain(40)) for _ in range(300)]
    return toxicity.fit(texts, [1] * 300 + [0] * 300)


def test_unseen_misspelling_is_toxic(toxic_model):
    words = toxicity._WordLogits(toxic_model[0])
    score = lambda texts: [toxicity.logit_of(t, words, toxic_model[1]) for t in texts]
    bad, good = score([toxic_text("grumblefinkk") for _ in range(50)]), score([" ".join(plain(40)) for _ in range(50)])
    assert sum(b > 0 for b in bad) >= 45 and sum(g > 0 for g in good) <= 5


def test_quality_of_texts_not_trained_on():
    good = lambda: " ".join(plain(30)) + "."
    bad = lambda: RND.choice(["{0} {0} {0} {1}", "{0}### {1}###", "{0} | {1} | {0} |"]).format(*plain(2))
    model = quality.fit([good() for _ in range(60)] + [bad() for _ in range(60)], [1] * 60 + [0] * 60)
    assert sum(quality.margin(good(), model) > 0 for _ in range(50)) >= 47
    assert sum(quality.margin(bad(), model) > 0 for _ in range(50)) <= 3


def test_odd_rows_and_empty_tables(spark, toxic_model):
    rows = [(i, t, "x") for i, t in enumerate(["good words here", "bad ### ###", None, "", "good words here"] * 3)] + [(None, "a b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _label string")
    labels = spark.createDataFrame([(i, int(t == "good words here"), 0) for i, t, _ in rows] + [(99, None, None)],
                                   "doc_id long, quality int, toxic int")
    for module, train, score in ((quality, quality.train, quality.quality), (toxicity, toxicity.train, toxicity.toxicity)):
        for some in (labels, labels.limit(0)):
            scores = [r[0] for r in docs.select(score(docs.text, train(docs, some))).collect()]
            assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)

import random

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm import simhash_groups as sg


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict) -> dict:
    """Least id reachable over pairs that differ in at most three bits, by comparing all of them."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@settings(max_examples=50, deadline=None)
@given(st.text(alphabet="aB \n\t É", max_size=60))
def test_fingerprint_of_any_text(text):
    assert sg._bit_majority(text.encode().lower().split(), 3) % 2**64 == plain_simhash(text)


def test_blocks_of_a_long_text_add_up(monkeypatch):
    words = [str(i % 37).encode() for i in range(500)]
    whole = sg._bit_majority(words, 3)
    monkeypatch.setattr(sg, "BLOCK", 16)
    assert sg._bit_majority(words, 3) == whole


def test_groups_match_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    texts = {}
    for i in range(120):
        base = texts[rnd.choice(list(texts))] if texts and rnd.random() < 0.5 else None
        words = base.split() if base else [f"w{rnd.randrange(500)}" for _ in range(rnd.randrange(1, 60))]
        if base and words and rnd.random() < 0.6:
            words[-1] = "changed"
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: " \n", 203: "One", 204: "oNE"}
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string, key string")
    got = {r.doc_id: r for r in sg.simhash_groups(df).collect()}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_links_find_every_close_pair(spark):
    rnd = random.Random(4)
    prints = {0, 2**64 - 1, 1 << 63}
    for _ in range(60):
        p = rnd.getrandbits(64)
        prints |= {p} | {p ^ sum(1 << b for b in rnd.sample(range(64), k)) for k in (1, 2, 3, 4)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    for distance in (1, 3, 4):
        got = sorted((r.src, r.dst) for r in sg.fingerprint_links(df, distance).collect())
        want = sorted((a, b) for a in signed for b in signed
                      if a < b and ((a ^ b) % 2**64).bit_count() <= distance)
        assert got == want


def test_keep_one_per_group(spark):
    same = "the same text in several rows of this table"
    rows = [(5, same, "a"), (3, same, "b"), (3, same, "b"), (9, "another text altogether, with words of its own", "c"),
            (None, same, "d"), (7, None, "e"), (8, "", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string").withColumn("_kept_id", F.lit(1))
    kept = sg.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["3", "7", "9", "None"]
    assert sg.keep_one_per_group(df.limit(0)).count() == 0


def test_fingerprint_variants_are_never_broadcast(spark, capsys):
    values = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    sg.fingerprint_links(values).explain()
    assert "Broadcast" not in capsys.readouterr().out

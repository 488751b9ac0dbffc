from hashlib import sha256

import pytest

from fleetlens.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some digests, and of each the texts before and after it at every level, by plain loops."""
    nodes = [(d, [i]) for i, d in enumerate(digests)]
    paths = [[] for _ in digests]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for side, (_, below) in enumerate(run):
                for x in below:
                    paths[x].append(("".join(d for d, _ in run[:side]), "".join(d for d, _ in run[side + 1:])))
            above.append((digest("".join(d for d, _ in run)), sum((b for _, b in run), [])))
        nodes = above
    return nodes[0][0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    least = lambda v: (v is not None, v if v is not None else 0)
    groups = []
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (least(r[0]), leaf(r[:5])))
        groups.append((own, *tree([leaf(r[:5]) for r in own])))
    root, tops = tree([g[1] for g in groups])
    out = []
    for (own, subroot, paths), top in zip(groups, tops):
        for r, path in zip(own, paths):
            folded = leaf([*r[:3], r[5], r[4]])
            for before, after in path + top:
                folded = digest(before + folded + after)
            out.append((r[0], leaf(r[:5]), subroot, root, digest("".join(a + b for a, b in path + top)), folded, folded == root))
    return out


def order(row):
    return tuple(map(str, row))


@pytest.mark.parametrize("height", [0, 1, 2, 3, 4, 7])
def test_addresses_are_a_permutation_with_subtrees_together(height):
    levels = merkle.addresses(height)
    assert sorted(sum((list(x) for x in levels), [])) == list(range((2 << height) - 1))
    assert [len(x) for x in levels] == [1 << (height - i) for i in range(height + 1)] and levels[-1][0] == 0
    if height == 3:  # two levels above four trees of two levels
        assert [list(x) for x in levels] == [[4, 5, 7, 8, 10, 11, 13, 14], [3, 6, 9, 12], [1, 2], [0]]


@pytest.mark.parametrize("height", [1, 2, 8])
def test_audit_equals_plain_loops(spark, scratch, height):
    rows = [(i * 3, "web" if i % 2 else None, lang, i, f"text {i}", i + (i % 5 == 0))
            for lang, n in (("en", 37), ("de", 1), (None, 6), ("Ünicode", 2), ("", 9)) for i in range(n)]
    # Made up oddities: a repeated row, a repeated id, NULL in every column, an empty and a long text.
    rows += [rows[3], (6, "other", "en", 1, "same id", 1), (None, None, None, None, None, None), (900, "web", "en", None, "", None),
             (901, "web", "en", 10, "é long " * 50_000, 11)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, came long")
    docs = docs.selectExpr("*", "1 as size", "2 as tree", "3 as position", "4 as digest", "5 as `group`", "6 as id")
    found = merkle.audit(docs.repartition(3), f"{scratch}/manifest", FIELDS, {"n_chars": "came"}, height=height)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.audit(docs, f"{scratch}/manifest", FIELDS, {}).collect() == []

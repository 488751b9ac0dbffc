import itertools
import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import main_text as mt

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="home"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav><script>var t="</p>";</script>
<div class="cookie-notice">We use cookies.</div><article><header><h1>The  title</h1></header><p><b>First &amp; best,<br>part&nbsp;one.<br>
<p>Short.</p><div class="ad">Buy now!</div><p>Second <a href="y">linked</a> part &lt;b&gt;.<form><input>Mail</form>
<section id="comments"><p>I disagree, entirely and at length, with all of this.</p></section></article>
<aside>Also read</aside><footer>&copy; us</footer>"""


def test_page_with_all_kinds_of_furniture():
    assert mt.text_of(PAGE, mt.fit([PAGE])) == "The title\nFirst & best, part one.\nShort.\nSecond linked part <b>."


def test_blocks_without_marks_use_the_classifier():
    text = "A long paragraph, with several parts; it reads like prose, and ends here. " * 3
    links = "".join(f"<div><a href='{i}'>Topic {i}</a></div>" for i in range(5))
    page = f"<body><div>{links}</div><div><p>{text}</p><p>Yes.</p><p>{text}</p></div></body>"
    marked = f"<nav>{links}</nav><main><p>{text}</p></main>"
    assert mt.text_of(page, mt.fit([marked])) == "\n".join([text.strip(), "Yes.", text.strip()])


def test_article_inside_a_wrapper_with_a_telling_name():
    for wrapper in ('class="content has-sidebar"', 'id="search-page"'):
        page = f"<body><div {wrapper}><article><p>The story.</p><div class='related'><article>More</article></div></article></div></body>"
        assert mt.text_of(page, mt.fit([PAGE])) == "The story."


def test_text_and_links_can_overrule_signs():
    text = "A long paragraph, with several parts; it reads like prose, and ends here. " * 12
    links = "".join(f"<li><a href='{i}'>Topic {i}</a>" for i in range(5))
    weights = mt.fit([f"<nav>{links}</nav><main><p>{text}</p></main>"])
    page = f"<div id='search-page'><p>{text}</p><p>{text}</p></div><main><ul>{links}</ul></main>"
    assert mt.text_of(page, weights) == "\n".join([text.strip()] * 2)


COSTS = st.lists(st.tuples(*[st.integers(0, 9)] * 3), max_size=8)


@settings(max_examples=300, deadline=None)
@given(COSTS)
def test_cut_is_as_cheap_as_the_best_labelling(costs):
    content, other, ties = ([c[i] for c in costs] for i in range(3))
    price = lambda labels: (sum(a if l else b for l, a, b in zip(labels, content, other))
                            + sum(t for x, y, t in zip(labels, labels[1:], ties) if x != y))
    best = min(map(price, itertools.product([False, True], repeat=len(costs))))
    assert price(mt.minimum_cut(content, other, ties[:-1])) == best


def test_odd_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, PAGE), (1, PAGE), (2, None), (None, ""), (3, "<"), (4, "&am")], "page_id long, html string")
    for some in (pages, pages.limit(0)):
        found = some.select("page_id", mt.main_text(some.html, mt.train(some))).collect()
        assert len(found) == some.count() and all(r[1] is not None for r in found)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["<![foo bar]>", "<![", "<![CDATA[", "]]>", "<!", "<!x", "<?", "</", "<p", ">", "<a href='", '"', "--", "<!--", "&#", "&#x110000;",
                                 "&amp", "<script>", "</script", "<p>", "</p>", "text ", "<![if !IE]>", "<![endif]-->", "<textarea>", "\0", "<div/"])
                | st.text(max_size=5), max_size=12))
def test_broken_markup_never_raises(parts):
    assert isinstance(mt.text_of("".join(parts), mt.fit([PAGE])), str)


def test_text_around_unknown_declarations_stays():
    assert [b.text for b in mt.blocks_of("<p>before</p><![foo bar]><p>after</p>")] == ["before", "after"]


def test_cut_with_links_between_distant_blocks_is_the_cheapest():
    rnd = random.Random(6)
    for _ in range(150):
        n = rnd.randrange(1, 9)
        content, other, ties = ([rnd.choice([0, rnd.random() * 3]) for _ in range(n)] for _ in range(3))
        links = [(*sorted(rnd.sample(range(n), 2)), rnd.random() * 2) for _ in range(rnd.randrange(5))] if n > 1 else []
        every = [*((i, i + 1, t) for i, t in enumerate(ties[:-1])), *links]
        price = lambda labels: (sum(c if chosen else o for chosen, c, o in zip(labels, content, other))
                                + sum(t for i, j, t in every if labels[i] != labels[j]))
        best = min(price(labels) for labels in itertools.product([True, False], repeat=n))
        assert abs(price(mt.minimum_cut(content, other, ties[:-1], links)) - best) < 1e-6


def test_long_pages_take_seconds():
    rnd, n = random.Random(7), 100_000
    scores = [rnd.gauss(1 if i // 50 % 2 else -1, 2) for i in range(n)]
    links = [(i - 7, i, 1.0) for i in range(7, n, 5)]
    began = time.process_time()
    labels = mt.minimum_cut([max(-s, 0) for s in scores], [max(s, 0) for s in scores], [1.0] * (n - 1), links)
    assert len(labels) == n and time.process_time() - began < 60


def test_blocks_of_one_element_hold_together_around_others():
    blocks = mt.blocks_of("<div><p>a</p>one<p>b</p>two<p>c</p><p>d</p>three</div>")
    assert [(blocks[i].text, blocks[j].text) for i, j, _ in mt.sibling_links(blocks)] == [("one", "two"), ("two", "three")]

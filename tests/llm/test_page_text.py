"""Article extraction on small made-up sites."""

from __future__ import annotations

import random

from storeline.llm.page_text import extract_page_text, match_trees, parse_page

SCHEMA = "page_id long, url string, html string, text string, kind string"

# A made-up site without telling element names: menu, notice, article, sidebar and comments are divs.
DIVS = """<html><head><title>t</title><script>if (a < b) { "<p>no</p>" }</script></head><body class="has-sidebar">
<div class="top-header"><h1>Daily News</h1></div><div id="mainMenu"><a href="/">Home</a> <a href="/a">Arts</a></div>
<div class="cookie-notice">We use cookies {n}.</div>
<div class="w1"><div class="w2"><h1>Title {n}</h1><p>First&nbsp;&amp; <b>best</b>
line {n}.<p>Second<br>line &lt;{n}&gt;<ul><li>one<li>two {n}</ul><div class="x9">Send this story to a friend</div>
<div class="user-comments"><p>Great article number {n}, I loved every single word of it and more!</p></div></div>
<div class="rightSidebar">Most read: story {n}</div></div><form><p>Mail {n}</p><input></form><footer>(c) {n}</footer>"""

ARTICLE = """<main><article class="post-{n}"><header><h1>Head {n}</h1></header><section><p>Text {n}</p></section>
<table><tr><td>cell<td>{n}</table><aside>See also {n}</aside></article><article class="teaser">Other {n}</article></main>"""


def texts(spark, rows):
    df = extract_page_text(spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA))
    return sorted(map(tuple, df.collect()), key=str)


def test_sites_lose_their_template(spark):
    pages = [(i, f"https://news.example.com/{i}", DIVS.replace("{n}", str(i))) for i in range(5)]
    pages += [(i, f"http://www.example.org/{i}", ARTICLE.replace("{n}", str(i))) for i in range(5, 9)]
    got = {i: text for i, _, text in texts(spark, pages)}
    for i in range(5):
        assert got[i].split("\n") == [f"Title {i}", f"First & best line {i}.", f"Second line <{i}>", "one", f"two {i}"]
    for i in range(5, 9):
        assert got[i].split("\n") == [f"Head {i}", f"Text {i}", "cell", str(i)]


def test_single_and_copied_pages_keep_their_article(spark):
    one = ARTICLE.replace("{n}", "7")
    want = "Head 7\nText 7\ncell\n7"
    rows = [(1, "http://one.example.com/", one), *[(2, "http://copies.example.com/", one)] * 4]
    assert [t for _, _, t in texts(spark, rows)] == [want] * 5


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep"
    rows = [(1, None, None), (2, "no url", ""), (3, "http://[", "just text &copy"), (4, "http://a.example.com", "<p>"),
            (None, None, "<article>no id</article>"), (5, "http://b.example.com", "</div></p><td>x</table>y<!-- z"),
            (6, "http://c.example.com", deep), (7, "http://d.example.com", "<p>word " * 20000)]
    got = {i: t for i, _, t in texts(spark, rows)}
    assert got == {1: "", 2: "", 3: "just text ©", 4: "", None: "no id", 5: "x\ny", 6: "deep",
                   7: "\n".join(["word"] * 20000)}
    assert texts(spark, []) == []


def test_matching_equals_brute_force():
    rng = random.Random(6)

    def tree(n):
        return [{"parent": -1, "label": "r"}] + [{"parent": rng.randrange(i), "label": rng.choice("ab")} for i in range(1, n)]

    def largest(t, u, a, b):
        """Best matching of two subtrees, trying every way to pair up or skip children."""
        if t[a]["label"] != u[b]["label"]:
            return 0
        below = [[i for i, n in enumerate(x) if n["parent"] == at] for x, at in ((t, a), (u, b))]

        def pair(cs, ds):
            if not cs or not ds:
                return 0
            return max(pair(cs[1:], ds), pair(cs, ds[1:]), largest(t, u, cs[0], ds[0]) + pair(cs[1:], ds[1:]))
        return 1 + pair(*below)

    for _ in range(60):
        t, u = tree(rng.randrange(1, 9)), tree(rng.randrange(1, 9))
        matched = match_trees(t, u)
        assert len(matched) == largest(t, u, 0, 0)
        assert all(t[a]["label"] == u[b]["label"] and (a == 0 or matched[t[a]["parent"]] == u[b]["parent"])
                   for a, b in matched.items())


def test_repeated_neighbours_are_one_node():
    page = parse_page("<div><div><h1>a</h1><p>b</div><div><h1>c</h1><p>d<p>e</div><div>f</div></div>")
    assert [n["label"] for n in page["tree"]] == ["page", "div", "div", "h1", "text", "div", "text"]
    assert [(b["node"], b["text"]) for b in page["blocks"]] == [(3, "a"), (4, "b"), (3, "c"), (4, "d"), (4, "e"), (6, "f")]

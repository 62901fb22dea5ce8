"""Extracts the main text of web pages by wrapper induction.

Every page is parsed into a tree of its structural elements; plain paragraphs, headings and
lists below one element count as one node. The most common tree of a host is its pattern. All
other trees of the host are aligned with it by simple tree matching, so that what its pages
say at the same place can be compared: a node with the same text on all pages is template, one
that varies is content. The article is then the element that holds most of the varying text,
without the parts that its tags or class names mark as menus, adverts, comments and the like.

Only trees and their statistics are compared. They are summed up per different tree before
anything is shuffled by host, so a host with most of the pages costs no more than others.

Defined results: NULL or empty pages and pages without text give an empty text. Pages without
a readable host are compared with each other. Repeated rows each keep their own result, and an
empty table gives no rows. Trees are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import map_rows
from storeline.session import materialize

# Elements that shape a page, those that only break a text into blocks, and those without text for readers.
STRUCTURE = set("body main article section div nav header footer aside form fieldset dialog details menu center h1 "
                "table tr td th button select textarea".split())
FLOW = set("p h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address summary caption hr".split())
UNREAD = set("head title script style noscript template iframe object svg math audio video canvas".split())
# Open elements that a new one ends, and those that it can't reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

# Parts of a page that aren't its article, by element and by words in class, id or role.
OTHER_ELEMENTS = set("nav footer aside form dialog menu button select textarea".split())
OTHER_WORDS = set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar widget widgets
    footer copyright complementary contentinfo ad ads advert adverts advertisement advertising banner sponsor
    sponsored promo promotion notice notices cookie cookies consent gdpr alert popup modal overlay newsletter subscribe
    signup login search share sharing social follow related recommended recommendations trending popular teaser
    comment comments reply replies respond disqus""".split())
HEADER_WORDS = {"header", "masthead"}
WORD = re.compile(r"[a-z]+")


class PageParser(HTMLParser):
    """Builds the tree (``parents``, ``labels``) and the text blocks (node, text, characters in
    links) of one page. Elements that only break a text belong to the node around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.labels = [-1], ["page"]
        self.open = [("page", 0)]
        self.text_nodes: dict[int, int] = {}
        self.blocks: list[tuple[int, str, int]] = []
        self.held: list[str] = []
        self.unread: list[str] = []
        self.links = self.linked = 0

    def node(self, label: str, parent: int) -> int:
        self.parents.append(parent)
        self.labels.append(label)
        return len(self.labels) - 1

    def end_block(self) -> None:
        """Store the text since the end of the last block."""
        text = " ".join("".join(self.held).split())
        if text:
            tag, at = self.open[-1]
            if tag != "h1":
                if at not in self.text_nodes:
                    self.text_nodes[at] = self.node("text", at)
                at = self.text_nodes[at]
            self.blocks.append((at, text, min(self.linked, len(text))))
        self.held, self.linked = [], 0

    def close_open(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``limits`` lies inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
            elif self.open[i][0] not in limits:
                continue
            return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread == ["head"] and (tag in STRUCTURE or tag in FLOW):
            self.unread = []  # a head that was never closed
        if tag in UNREAD:
            self.unread.append(tag)
        if self.unread:
            return
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.held.append(" ")
        elif tag in STRUCTURE or tag in FLOW:
            self.end_block()
            self.close_open({"p"}, STRUCTURE)
            self.close_open(*ENDS.get(tag, (set(), set())))
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            words = " ".join(sorted(set(WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()))))
            at = self.open[-1][1]
            if tag != "hr":
                self.open.append((tag, self.node(f"{tag} {words}".strip(), at) if tag in STRUCTURE or words else at))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag in self.unread:
                del self.unread[self.unread.index(tag):]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in STRUCTURE or tag in FLOW:
            self.end_block()
            self.close_open({tag}, STRUCTURE if tag in FLOW else set())

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.held.append(data)
            if self.links:
                self.linked += len(data.strip())


def children_of(parents: list[int]) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in parents]
    for i, p in enumerate(parents[1:], 1):
        below[p].append(i)
    return below


def merge_repeats(parents: list[int], labels: list[str]) -> tuple[list[dict], list[int]]:
    """The tree in which neighbours that look alike down to their leaves are one node, and the
    node that each old one became."""
    looks, run = [0] * len(labels), [0] * len(labels)
    below = children_of(parents)
    for i in reversed(range(len(labels))):
        shape, last = [labels[i]], None
        for c in below[i]:
            if looks[c] != last:
                shape.append(looks[c])
            run[c], last = len(shape), looks[c]
        looks[i] = xxhash.xxh64_intdigest(repr(shape))
    tree, became, new = [{"parent": -1, "label": labels[0]}], [0] * len(labels), {}
    for i in range(1, len(labels)):
        place = became[parents[i]], run[i]
        if place not in new:
            new[place] = len(tree)
            tree.append({"parent": place[0], "label": labels[i]})
        became[i] = new[place]
    return tree, became


def parse_page(html: str) -> dict:
    """A page's merged tree, what each of its nodes says, and its blocks in page order."""
    parser = PageParser()
    parser.feed(html)
    if not re.match("<[a-zA-Z/!?]", parser.rawdata):  # else the page ends within a tag or comment
        parser.close()
    parser.end_block()
    tree, became = merge_repeats(parser.parents, parser.labels)
    said: dict[int, list] = {}
    for at, text, linked in parser.blocks:
        node = said.setdefault(became[at], [0, xxhash.xxh64()])
        node[0] += len(text) - linked
        node[1].update(text.encode() + b"\n")
    return {"tree": tree, "blocks": [{"node": became[at], "text": text} for at, text, _ in parser.blocks],
            "said": [{"node": n, "plain": plain, "digest": h.intdigest() >> 1} for n, (plain, h) in said.items()]}


def match_trees(tree: list[dict], pattern: list[dict]) -> dict[int, int]:
    """Simple tree matching: the largest set of node pairs with equal labels, matched parents and
    matched neighbours in the same order. Gives the pattern's node for each matched one."""
    below, wanted = (children_of([n["parent"] for n in t]) for t in (tree, pattern))
    pairs = [(0, 0)]
    for a, b in pairs:
        pairs += [(c, d) for c in below[a] for d in wanted[b] if tree[c]["label"] == pattern[d]["label"]]
    size: dict[tuple[int, int], int] = {}

    def best(a: int, b: int) -> list[list[int]]:
        """Pairs matched below ``a`` and ``b`` for all beginnings of their children."""
        table = [[0] * (len(wanted[b]) + 1)]
        for c in below[a]:
            row, above = [0], table[-1]
            for j, d in enumerate(wanted[b]):
                row.append(max(above[j + 1], row[j], above[j] + size.get((c, d), 0)))
            table.append(row)
        return table

    for a, b in reversed(pairs):
        size[a, b] = 1 + best(a, b)[-1][-1]
    matched, todo = {}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        matched[a] = b
        table, i, j = best(a, b), len(below[a]), len(wanted[b])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((below[a][i], wanted[b][j]))
    return matched


def article_nodes(tree: list[dict], facts: dict[int, dict], min_pages: int) -> list[int]:
    """The nodes that hold the article. ``facts`` has, for nodes with text, the ``pages`` of the host
    that have text there, its ``plain`` characters outside links, and whether it is the ``same`` on all."""
    below = children_of([n["parent"] for n in tree])
    tags = [n["label"].split()[0] for n in tree]
    words = [set(n["label"].split()[1:]) for n in tree]
    holds_title = [t in ("h1", "article", "main") for t in tags]
    for i in reversed(range(1, len(tree))):
        holds_title[tree[i]["parent"]] |= holds_title[i]
    other, in_article = [False] * len(tree), [False] * len(tree)
    for i in range(1, len(tree)):
        parent = tree[i]["parent"]
        in_article[i] = in_article[parent] or tags[i] in ("article", "main")
        marked = words[i] & (OTHER_WORDS if in_article[i] else OTHER_WORDS | HEADER_WORDS)
        other[i] = (other[parent] or tags[i] in OTHER_ELEMENTS or (tags[i] == "header" and not in_article[i])
                    or bool(marked and not (holds_title[i] and tags[i] not in ("article", "h1"))))
    nodes = [i for i in facts if not other[i]]
    # If even the longest text is the same on all pages, they are copies and tell nothing about a template.
    if nodes and not facts[max(nodes, key=lambda i: facts[i]["plain"])]["same"]:
        nodes = [i for i in nodes if not facts[i]["same"] or facts[i]["pages"] < min_pages
                 or (tags[i] == "h1" and in_article[i])]
    plain = [0] * len(tree)
    for i in nodes:
        plain[i] = facts[i]["plain"]
    total = list(plain)
    for i in reversed(range(1, len(tree))):
        total[tree[i]["parent"]] += total[i]
    top = next((max(found, key=lambda i: total[i]) for tag in ("article", "main")
                if (found := [i for i in range(len(tree)) if tags[i] == tag and total[i]])), None)
    if top is None:
        top = 0
        while heavy := [c for c in below[top] if 2 * total[c] > total[top]]:
            titled = any(holds_title[c] and total[c] and c != heavy[0] for c in below[top])
            if titled or not below[heavy[0]]:
                break
            top = heavy[0]
    inside = [i == top for i in range(len(tree))]
    for i in range(1, len(tree)):
        inside[i] |= inside[tree[i]["parent"]]
    return sorted(i for i in nodes if inside[i])


TREE = "array<struct<parent:int,label:string>>"


def parse_pages(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Every page's tree, statements and blocks; ``kind`` names pages of one host with the same tree."""
    def parse(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            yield {"page_id": r["page_id"], "url": r["url"], "host": r["host"], **parse_page(r["html"])}

    given = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.try_parse_url(url_col, F.lit("HOST")), F.lit("")).alias("host"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
    parsed = map_rows(given, parse, f"page_id {{page_id}}, url {{url}}, host string, tree {TREE}, "
                                    "blocks array<struct<node:int,text:string>>, "
                                    "said array<struct<node:int,plain:bigint,digest:bigint>>", size=50)
    return parsed.withColumn("kind", F.xxhash64("host", "tree"))


def induce_wrappers(parsed: DataFrame, min_pages: int = 3) -> DataFrame:
    """For every ``kind`` of page the nodes that hold its article, in ``kept``."""
    kinds = materialize(parsed.groupBy("kind").agg(F.first("host").alias("host"), F.first("tree").alias("tree"),
                                                   F.count(F.lit(1)).alias("pages")))
    patterns = kinds.groupBy("host").agg(F.max(F.struct("pages", "kind", "tree")).alias("pattern"))

    def align(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            matched = match_trees(r["tree"], r["pattern"]["tree"])
            for node in range(len(r["tree"])):
                like = matched.get(node)
                yield {"kind": r["kind"], "node": node, "slot_kind": r["kind"] if like is None else r["pattern"]["kind"],
                       "slot": node if like is None else like}

    slots = map_rows(kinds.join(patterns, "host"), align, "kind bigint, node int, slot_kind bigint, slot int", size=5000)
    said = parsed.select("kind", F.inline("said")).groupBy("kind", "node").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("plain").alias("plain"), F.min("digest").alias("low"),
        F.max("digest").alias("high"))
    facts = materialize(said.join(slots, ["kind", "node"]))
    shared = facts.groupBy("slot_kind", "slot").agg(
        F.sum("pages").alias("pages"), F.sum("plain").alias("plain"), (F.min("low") == F.max("high")).alias("same"))
    per_kind = facts.select("kind", "node", "slot_kind", "slot").join(shared, ["slot_kind", "slot"]) \
        .groupBy("kind").agg(F.collect_list(F.struct("node", "pages", "plain", "same")).alias("facts"))

    def choose(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            yield {"kind": r["kind"], "kept": article_nodes(r["tree"], {f["node"]: f for f in r["facts"]}, min_pages)}

    return map_rows(per_kind.join(kinds.select("kind", "tree"), "kind"), choose, "kind bigint, kept array<int>")


def extract_page_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      min_pages: int = 3, broadcast_kinds: int = 100_000) -> DataFrame:
    """``page_id``, ``url`` and the article of every page as ``text``: its blocks in page order, one
    a line. Text that stands at one place on all pages of a host is left out as template if at
    least ``min_pages`` pages have it. The texts are shuffled only if there are more than
    ``broadcast_kinds`` different trees."""
    parsed = materialize(parse_pages(pages, id_col, url_col, html_col))
    wrappers = materialize(induce_wrappers(parsed, min_pages))
    few = wrappers.count() <= broadcast_kinds
    wrapped = parsed.join(F.broadcast(wrappers) if few else wrappers, "kind", "left")
    kept = F.filter("blocks", lambda b: F.array_contains("kept", b["node"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return wrapped.select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))

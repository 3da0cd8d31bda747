"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's tree is aligned with those of a few typical pages
of the host by simple tree matching; text that stays the same at its place across pages with different
articles is part of the template, and text that varies fills a slot. What a page returns is the
text of its slots, less the parts whose element, role or class says that they are menus, adverts,
forms or the like. Hosts with too few pages to tell keep everything but those parts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var"}
# Elements, roles and class or id names of what is not the article.
NOT_ARTICLE = {"head", "title", "nav", "footer", "aside", "script", "style", "noscript", "template", "dialog",
               "button", "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
         "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
         "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
COMMENTS = {"comment", "comments", "disqus"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# What else a compound name may hold, as in "site-footer" or "comment-list". Others, such as
# "has-sidebar" or "comments-open", describe the layout around an article.
BOXES = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "group", "inner", "item", "items",
         "links", "list", "post", "posts", "section", "site", "text", "title", "top", "wrap", "wrapper"}
# An element of the key's kind ends when one of these starts.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
DEEPEST = 60

# A text is part of the template if it stands at its place on this many pages with different
# articles, and on this share of all of them.
TEMPLATE_PAGES = 8
TEMPLATE_SHARE = 0.9
PAGES_PER_TASK = 500


def _marks(names: str) -> set[str]:
    """The words by which class or id names say that an element is not the article."""
    found = set()
    for name in names.lower().split():
        parts = set(re.findall(r"[^\W\d_]+", name))
        if parts <= MARKS | BOXES:
            found |= parts & MARKS
    return found


class _Page(HTMLParser):
    """Text blocks of a page outside dropped parts, with the tree of elements that hold them.

    Whether an element is dropped for its class or id is settled at the end: one that holds an
    article or most of the page's text stays. Comments may be longer than the article they are about.
    A form is such an element too, as some sites put the whole page into one; it must hold a paragraph or heading to stay.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = ["html", "", []]
        # Tag, node, dropped, within the article, and the innermost marked element around it.
        self.stack = [("", self.root, False, False, -1)]
        self.marked: list[tuple[int, bool]] = []  # the marked element around it, whether it may outgrow the article
        self.holders: set[int] = set()  # marked elements that hold an article
        self.bare_forms: set[int] = set()  # forms without a paragraph or heading
        self.headed = False  # whether a main element or an article with a first-level heading was found
        self.found: list[tuple[list, bool, list[tuple[str, int]]]] = []
        self.text: list[tuple[str, int]] = []
        self.feed(html)
        self.close()
        self._end_block()
        self.blocks: list[tuple[str, bool]] = []
        dropped = self._dropped() if self.marked else set()
        for node, article, pieces in self.found:
            text = " ".join("".join(piece for piece, mark in pieces if mark not in dropped).split())
            if text:
                node[:] = ["#text", hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest(), [], len(text)]
                self.blocks.append((text, article))

    def _around(self, mark: int) -> list[int]:
        """A marked element and those around it."""
        out = []
        while mark >= 0:
            out.append(mark)
            mark = self.marked[mark][0]
        return out

    def _dropped(self) -> set[int]:
        """The marked elements that are left out."""
        sizes, total, has_article = [0] * len(self.marked), 0, False
        for _, article, pieces in self.found:
            for piece, mark in pieces:
                size = len("".join(piece.split()))
                total += size
                around = self._around(mark)
                for at in around:
                    sizes[at] += size
                has_article |= article and size > 0 and not any(self.marked[at][1] for at in around)
        dropped: set[int] = set()
        for at, (outer, outgrows) in enumerate(self.marked):
            most = 2 * sizes[at] > total and at not in self.bare_forms and not (outgrows and has_article)
            if outer in dropped or not (most or at in self.holders):
                dropped.add(at)
        return dropped

    def _end_block(self) -> None:
        if any(not piece.isspace() for piece, _ in self.text):
            _, node, _, article, _ = self.stack[-1]
            node[2].append(text := ["", "", []])
            self.found.append((text, article, self.text))
            self.text = []
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append((" ", -1))
            return
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag not in INLINE:
            open_ = [x[0] for x in self.stack]
            if "p" in open_:
                self._close("p")
            elif tag in ENDED_BY.get(open_[-1], ()):
                self._close(open_[-1])
        _, node, dropped, article, mark = self.stack[-1]
        named = {name: value or "" for name, value in attrs if name in ("class", "id", "role")}
        marks = _marks(f"{named.get('class', '')} {named.get('id', '')}") if named else set()
        role = named.get("role", "").lower()
        dropped = dropped or tag in NOT_ARTICLE or role in ROLES or tag == "header" and not article
        self.headed |= not dropped and (tag == "main" or role == "main" or tag == "h1" and article)
        if tag in ("article", "main") or role in ("main", "article"):
            article = True
            # A single comment may be an article element too.
            if not dropped and not marks & COMMENTS:
                self.holders.update(self._around(mark))
        elif (marks or tag == "form") and not dropped and tag not in ("html", "body"):
            self.marked.append((mark, tag == "form" or bool(marks & COMMENTS)))
            mark = len(self.marked) - 1
            if tag == "form":
                self.bare_forms.add(mark)
        elif tag in PROSE and self.bare_forms:
            self.bare_forms.difference_update(self._around(mark))
        if tag not in INLINE and not dropped and len(self.stack) < DEEPEST:
            node[2].append(node := [tag, "", []])
        self.stack.append((tag, node, dropped, article, mark))

    def _close(self, tag: str) -> None:
        while self.stack[-1][0] != tag:
            self.stack.pop()
        self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if any(x[0] == tag for x in reversed(self.stack)):
            if tag in INLINE:
                # A stray end of an inline element doesn't end the blocks around it.
                for at in range(len(self.stack) - 1, 0, -1):
                    if self.stack[at][0] == tag:
                        self._close(tag)
                        break
                    if self.stack[at][0] not in INLINE:
                        break
            else:
                self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][2]:
            self.text.append((data, self.stack[-1][4]))


class _Levels:
    """Sibling trees with all below them, level by level, so that one tree is weighed against all of a level at once."""

    def __init__(self, trees: list[list]):
        self.tags: list[dict[str, np.ndarray]] = []  # for each level and tag, 1 where a tree has it
        self.texts: list[dict[str, list[int]]] = []  # for each level and text, where it stands
        self.firsts: list[np.ndarray] = []  # for each level, the trees that are their parent's first
        self.floors: list[np.ndarray] = []  # for each level, what sets the trees of one parent above those before
        self.parents: list[np.ndarray] = []  # for each level, the places of the parents in the level above
        counts = [len(trees)]
        while trees:
            tags, texts = defaultdict(list), defaultdict(list)
            for at, tree in enumerate(trees):
                tags[tree[0]].append(at)
                if tree[0] == "#text":
                    texts[tree[1]].append(at)
            self.tags.append({})
            for tag, places in tags.items():
                self.tags[-1][tag] = np.zeros(len(trees), np.int64)
                self.tags[-1][tag][places] = 1
            self.texts.append(texts)
            sizes = np.array(counts)
            self.parents.append(np.flatnonzero(sizes))
            sizes = sizes[self.parents[-1]]
            self.firsts.append(np.cumsum(sizes) - sizes)
            self.floors.append(np.repeat(np.arange(len(sizes)) << 32, sizes))
            counts = [len(tree[2]) for tree in trees]
            trees = [child for tree in trees for child in tree[2]]

    def best(self, trees: list[list], level: int = 0) -> np.ndarray:
        """The weight of the best alignment of a list with the trees of each parent in a level, up to each of them."""
        floor, firsts = self.floors[level], self.firsts[level]
        best, before = floor.copy(), np.empty_like(floor)
        for tree in trees:
            weights = self.weights(tree, level)
            if weights is not None:
                before[1:] = best[:-1]
                before[firsts] = floor[firsts]
                before += weights
                best = np.maximum.accumulate(np.maximum(best, before, out=before))
                before = np.empty_like(floor)
        return best - floor

    def weights(self, tree: list, level: int = 0) -> np.ndarray | None:
        """The weight of a tree's match with each tree of a level; None if there is none."""
        same = self.tags[level].get(tree[0])
        if same is None:
            return None
        if tree[0] == "#text":
            if at := self.texts[level].get(tree[1]):
                same = same.copy()
                same[at] = 3
            return same
        if level + 1 == len(self.tags):
            return same
        below, parents = self.best(tree[2], level + 1), self.parents[level + 1]
        weights = same.copy()
        weights[parents] += below[np.append(self.firsts[level + 1][1:], len(below)) - 1] * same[parents]
        return weights


def _best_pairs(a: list[list], b: list[list]) -> list[tuple[list, list]]:
    """The pairs of the heaviest alignment of two lists in order.

    The first list is halved where the best alignments of both halves meet, so memory grows with the lists' lengths only.
    """
    if not a or not b:
        return []
    if len(a) == len(b) == 1:
        return [(a[0], b[0])]
    if len(a) == 1:
        weights = _Levels(b).weights(a[0])
        return [] if weights is None else [(a[0], b[int(weights.argmax())])]
    half = len(a) // 2
    total = np.zeros(len(b) + 1, np.int64)
    total[1:] += _Levels(b).best(a[:half])
    total[:-1] += _Levels(b[::-1]).best(a[half:][::-1])[::-1]
    cut = int(total.argmax())
    return _best_pairs(a[:half], b[:cut]) + _best_pairs(a[half:], b[cut:])


def _aligned(a: list[list], b: list[list]) -> tuple[int, list[list]]:
    """``common_parts`` of two lists of trees that are matched in order.

    Equal trees at both ends are matched at once, which never costs weight.
    """
    start, most = 0, min(len(a), len(b))
    while start < most and a[start][1] == b[start][1]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end][1] == b[-1 - end][1]:
        end += 1
    found = a[:start] + a[len(a) - end:]
    parts = [common_parts(x, y) for x, y in _best_pairs(a[start:len(a) - end], b[start:len(b) - end])]
    return sum(tree[3] for tree in found) + sum(part[0] for part in parts), found + [tree for part in parts for tree in part[1]]


def common_parts(a: list, b: list) -> tuple[int, list[list]]:
    """Simple tree matching: the weight of the best top-down alignment of two trees, and what is equal in it.

    The trees are those of ``_repeated``; the equal parts are returned as subtrees of ``a``. Equal texts weigh
    more, so that a text which both pages hold finds its like when one of them has more paragraphs.
    """
    if a[0] != b[0]:
        return 0, []
    if a[1] == b[1]:
        return a[3], [a]
    if a[0] == "#text":
        return 1, []
    weight, found = _aligned(a[2], b[2])
    return weight + 1, found


def _texts(tree: list) -> list[list]:
    """A tree's text nodes in page order."""
    return [tree] if tree[0] == "#text" else [x for child in tree[2] for x in _texts(child)]


def _repeated(tree: list, texts: set[str]) -> list | None:
    """A tree with only these texts and the elements that hold them.

    Its nodes are tag, a digest of everything within, children and the weight of a match with an equal tree.
    """
    if tree[0] == "#text":
        return ["#text", tree[1], [], 3] if tree[1] in texts else None
    children = [x for x in (_repeated(child, texts) for child in tree[2]) if x]
    if not children:
        return None
    return [tree[0], hash((tree[0], *(x[1] for x in children))), children, 1 + sum(x[3] for x in children)]


def _places(tree: list, path: str = "") -> dict[int, str]:
    """For each text node, its digest and the elements around it."""
    if tree[0] == "#text":
        return {id(tree): f"{tree[1]} {hashlib.blake2b(path.encode('utf-8', 'replace'), digest_size=8).hexdigest()}"}
    return {at: place for child in tree[2] for at, place in _places(child, f"{path}/{tree[0]}").items()}


def constant_texts(trees: list[list]) -> list[list[str]]:
    """For each tree of one host, the places at which it has the same text as a typical page.

    The typical pages are those in the middle and at the quarters by their number of texts. Texts that
    only one of two pages holds are the same nowhere, so they take no part in their alignment.
    """
    pages = Counter(digest for tree in trees for digest in {x[1] for x in _texts(tree)})
    repeated = {digest for digest, n in pages.items() if n > 1}
    trees = [_repeated(tree, repeated) for tree in trees]
    by_size = sorted((at for at, tree in enumerate(trees) if tree), key=lambda at: len(_texts(trees[at])))
    models = [trees[at] for at in sorted({by_size[len(by_size) * q // 4] for q in (1, 2, 3)})] if by_size else []
    same: list[set[str]] = [set() for _ in trees]
    texts = [{x[1] for x in _texts(tree)} if tree else set() for tree in trees]
    for model in models:
        places, held = _places(model), {x[1] for x in _texts(model)}
        for found, tree, others in zip(same, trees, texts):
            if tree and not held.isdisjoint(others):
                shared = held & others
                ours, at = (model, places) if shared == held else (part := _repeated(model, shared), _places(part))
                theirs = tree if shared == others else _repeated(tree, shared)
                found.update(at[id(text)] for part in common_parts(ours, theirs)[1] for text in _texts(part))
    return [sorted(found) for found in same]


def page_text(html: str | None, template: list[str] | None = None) -> str:
    """The article's blocks, joined by blank lines, without the texts that stand at the places in ``template``.

    Article elements without a first-level heading that hold less than half of the text are teasers: all blocks count then.
    """
    page = _Page(html or "")
    blocks = page.blocks
    if template is not None and len(template):
        places, constant = _places(page.root), set(template)
        blocks = [block for block, node in zip(blocks, _texts(page.root)) if places[id(node)] not in constant]
    inside = [text for text, article in blocks if article]
    if not inside or not page.headed and 2 * sum(map(len, inside)) < sum(len(text) for text, _ in blocks):
        inside = [text for text, _ in blocks]
    return "\n\n".join(inside)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    The text is empty for a page that is NULL or has none. Pages without a host form a group
    of their own. Rows with equal html on one host have equal texts.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"),
                        F.struct(F.xxhash64(html), F.xxhash64(F.lit(1), html)).alias("html_id"))

    shared_dir(pages.sparkSession)
    trees = F.pandas_udf(lambda column: column.map(lambda page: json.dumps(_Page(page or "").root)), "string")
    outlines = rows.select("host", "html_id", trees("html").alias("tree")).dropDuplicates(["host", "html_id"])
    # Copies of a page are one outline, so they don't count for the parts either.
    parts = rows.where("host <> ''").select("host", "html_id").distinct().groupBy("host").agg(F.count("*").alias("n")).where(
        F.col("n") >= TEMPLATE_PAGES).select("host", F.ceil(F.col("n") / PAGES_PER_TASK).alias("parts"))
    outlines = outlines.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("html_id"), F.col("parts")))

    def aligned(part: pd.DataFrame) -> pd.DataFrame:
        trees = [json.loads(tree) for tree in part["tree"]]
        # Copies of one article say nothing about the template: pages with the same longest text count once.
        articles = [max(((x[3], x[1]) for x in _texts(tree)), default=(0, None))[1] for tree in trees]
        out = pd.DataFrame({"host": part["host"], "html_id": part["html_id"], "article": articles, "places": constant_texts(trees)})
        return out[out["article"].notna()]

    same = outlines.groupBy("host", "part").applyInPandas(
        aligned, "host string, html_id struct<col1:bigint,col2:bigint>, article string, places array<string>").checkpoint()
    # All parts of a host tell together which texts are constant; the empty place counts its articles.
    seen = same.select("host", "article", F.explode(F.concat(F.array(F.lit("")), "places")).alias("place")).distinct().groupBy(
        "host", "place").agg(F.count("*").alias("n")).where((F.col("n") >= TEMPLATE_PAGES) | (F.col("place") == "")).checkpoint()
    articles = seen.where("place = ''").select("host", F.col("n").alias("articles"))
    constant = seen.where("place <> ''").join(articles, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("articles")).groupBy(
        "host").agg(F.collect_list("place").alias("constant"))
    templates = same.join(constant, "host").select(
        "host", "html_id", F.array_intersect("places", "constant").alias("template")).where(F.size("template") > 0)
    text = F.pandas_udf(lambda htmls, templates: pd.Series([page_text(h, t) for h, t in zip(htmls, templates)]), "string")
    return rows.join(templates, ["host", "html_id"], "left").select(
        "page_id", "url", text("html", "template").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))

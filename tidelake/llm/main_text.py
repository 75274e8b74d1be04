"""Main text of web pages after the removal of site templates.

Every page is parsed into elements, and each element's subtree is hashed. Spark counts with how many
different main texts of its host a subtree stands; one that recurs with many, and with a good share
of them all, is part of the site's template and is deleted from all pages. Copies of a page under
other addresses or from later visits have the same main text, so they count once. Menus, adverts and the like that differ from page to page are recognised
by their element or class. Paragraphs inside an article are authored text, which many pages may
quote, so recurrence doesn't count against them.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelake.llm.tables import corpus_table, stored

MIN_PAGES = 10
MIN_SHARE = 0.1

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption td th ul ol dl table tbody thead tr".split())
BLOCKS = PROSE - {"td", "th"} | frozenset("article aside body div fieldset figure footer form header hr main nav section".split())
ROOTS = ("article", "main")
UNWANTED = frozenset("aside button dialog footer form head menu nav object select".split())
# Whole class names, ids and roles, with "-" for "_".
UNWANTED_NAMES = frozenset("""ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-wrapper
    banner breadcrumb breadcrumbs comment comments comment-form comment-list comment-respond comments-area comments-section
    consent contentinfo cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice disqus disqus-thread footer
    main-menu main-nav main-navigation menu nav navbar nav-menu navigation newsletter newsletter-signup notice notices
    page-footer popup post-navigation promo related related-articles related-posts related-stories share share-bar
    share-buttons sharing sidebar site-footer site-nav site-navigation social social-links social-share sponsored
    subscribe""".split())
# Names that tell comments and teasers from the articles of a page.
ASIDE_NAMES = frozenset("""ad advert advertisement comment comment-body comment-list comments comments-area comments-section
    disqus disqus-thread promo related related-articles related-posts related-stories replies reply sponsored teaser
    teasers""".split())


class Element:
    __slots__ = ("tag", "parts", "named", "aside", "holds_article", "opening", "digest")

    def __init__(self, tag: str, opening: str = ""):
        self.tag, self.opening, self.digest = tag, opening, 0
        self.parts: list[Element | str] = []
        names = {w for m in NAMES.finditer(opening) for w in "".join(filter(None, m.groups())).lower().replace("_", "-").split()}
        self.named = not names.isdisjoint(UNWANTED_NAMES)
        self.aside = not names.isdisjoint(ASIDE_NAMES)
        self.holds_article = False

    def unwanted(self, asides: bool) -> bool:
        """Names tell nothing about an article or what is laid out around it, except for comments and
        teasers, which are wanted with ``asides``."""
        if self.tag in UNWANTED:
            return True
        return self.aside and not asides if self.holds_article or self.tag in ROOTS else self.named

    def authored(self) -> int:
        """2 for an article, 1 for a main element around articles, 0 for others."""
        return 0 if self.tag not in ROOTS else 1 if self.tag == "main" and self.holds_article else 2


def parse(page: str) -> Element:
    """The page's elements; missing end tags are supplied where HTML implies them."""
    root = Element("body")
    stack, at, end = [root], 0, len(page)
    page += ">"  # a tag still open at the end takes the rest; without this, each such tag is searched to there
    for found in TOKEN.finditer(page):
        if found.start() > at:
            stack[-1].parts.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found["end"]:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in BLOCKS:  # a new block ends an open paragraph, and a list item the one before
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth].tag
                if open_tag == "p" or open_tag == tag and tag in ("li", "dt", "dd", "tr"):
                    del stack[depth:]
                    break
                if open_tag in BLOCKS:
                    break
        element = Element(tag, found["attributes"])
        stack[-1].parts.append(element)
        if tag in ROOTS:
            for around in stack:
                around.holds_article = True
        if tag not in VOID and not found["attributes"].endswith("/"):
            stack.append(element)
    stack[-1].parts.append(page[at:end])
    return root


def walk(element: Element) -> Iterator[tuple[Element, bool]]:
    """All elements below this one, children first, and whether each is prose of an article."""
    pending = [(element, 0, False)]
    while pending:
        e, inside, done = pending.pop()
        if done:
            yield e, inside == 2 and e.tag in PROSE
            continue
        pending.append((e, inside, True))
        below = max(inside, e.authored())
        pending += [(p, below, False) for p in e.parts if isinstance(p, Element)]


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def digest_subtrees(root: Element) -> set[int]:
    """Hash every subtree; the result holds those that may belong to a template."""
    found = set()
    for e, prose in walk(root):
        text = "\0".join(" ".join(p.split()) if isinstance(p, str) else str(p.digest) for p in e.parts)
        e.digest = digest(f"{e.tag}\0{e.opening}\0{text}")
        if e is not root and e.tag in BLOCKS and e.tag not in ROOTS and not prose:
            found.add(e.digest)
    return found


def blocks_of(root: Element, templates: frozenset[int], asides: bool) -> list[str]:
    """Text blocks in page order without unwanted elements and templates."""
    blocks, line = [], []
    pending: list = [(root, root.authored())]
    while pending:
        part, inside = pending.pop()
        if part is None:
            if text := " ".join("".join(line).split()):
                blocks.append(text)
            line.clear()
        elif isinstance(part, str):
            line.append(markup.unescape(part))
        elif part.tag in VOID or part.tag in ("td", "th"):
            line.append(" ")
        if not isinstance(part, Element):
            continue
        prose = inside == 2 and part.tag in PROSE
        if part.unwanted(asides) or part.tag == "header" and not inside or part.digest in templates and not prose and part is not root:
            continue
        edge = [(None, inside)] if part.tag in BLOCKS else []
        below = max(inside, part.authored())
        pending += [*edge, *((p, below) for p in reversed(part.parts)), *edge]
    return blocks


def main_text(page: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The blocks of all articles and main elements, joined by empty lines; without any, the page's."""
    if not page:
        return ""
    root = parse(page)
    if templates:
        digest_subtrees(root)
    return text_of(root, templates)


def text_of(root: Element, templates: frozenset[int]) -> str:
    """Comments and teasers are left out if there is an article besides them."""
    blocks = [b for e in outermost(root) for b in blocks_of(e, templates, False)]
    return "\n\n".join(blocks or blocks_of(root, templates, True))


def outermost(root: Element) -> list[Element]:
    """Articles and main elements in page order, without those inside others."""
    found, pending = [], [root]
    while pending:
        e = pending.pop()
        if e.unwanted(False):
            continue
        if e.tag in ROOTS:
            found.append(e)
        else:
            pending += [p for p in reversed(e.parts) if isinstance(p, Element)]
    return found


def page_digests():
    """A column function from a page to the digests of its main text and of its possible templates."""

    @F.pandas_udf("content long, subtrees array<long>")
    def digests(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for root in (parse(p) if p else None for p in pages):
            rows.append((digest(text_of(root, frozenset())), sorted(digest_subtrees(root))) if root else (None, []))
        return pd.DataFrame({"content": pd.array([c for c, _ in rows], "Int64"), "subtrees": [s for _, s in rows]})

    return digests


def text_without():
    """A column function from a page and its templates to the main text."""

    @F.pandas_udf("string")
    def text(pages: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, frozenset(() if t is None else t)) for p, t in zip(pages, templates)], dtype=object)

    return text


def templates_of(subtrees: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Host and subtree of every template among ``subtrees`` (host, content, subtree)."""
    place = ["host", "subtree"]
    often = subtrees.where("subtree is not null").groupBy(place).agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    contents = subtrees.join(often.select(place), place).groupBy(place).agg(F.count_distinct("content").alias("n"))
    hosts = subtrees.groupBy("host").agg(F.count_distinct("content").alias("of"))
    return (contents.where(F.col("n") >= min_pages).join(hosts, "host")
            .where(F.col("n") >= min_share * F.col("of")).select(place))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html), null or empty pages giving "".

    A subtree is a template if it stands on ``min_pages`` pages of its host with different main
    texts, and on ``min_share`` of all such pages. Pages without a host count as one site. Rows that repeat a page_id keep a row each.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    digests = pages.select("page_id", host.alias("host"), page_digests()("html").alias("d"))
    subtrees = stored(digests.select("page_id", "host", "d.content", F.explode_outer("d.subtrees").alias("subtree")), "subtrees")
    templates = stored(templates_of(subtrees, min_pages, min_share), "templates")
    by_page = (subtrees.join(templates, ["host", "subtree"]).groupBy("page_id")
               .agg(F.collect_set("subtree").alias("templates")).withColumnRenamed("page_id", "on_page"))
    text = text_without()("html", "templates")
    return (pages.select("page_id", "url", "html").join(by_page, F.col("page_id").eqNullSafe(F.col("on_page")), "left")
            .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(corpus_table(spark, folder, "pages"))

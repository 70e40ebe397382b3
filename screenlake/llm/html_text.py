"""Main text of web pages by consensus host paths.

Pages of one host share templates.  Each page scores its containers by the
running text in them and votes for the innermost one that holds it all, named by
its generalised path of tags and classes.  The paths that win on a host then say
where the text of all its pages is, also of those with parts around the article
that nothing marks as such.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.tables import carried, read_table, restored, staged, without

#: A path must have this share of its host's votes to be used there.
MIN_VOTE_SHARE = 0.1

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
SPACE = re.compile(r"\s+")

#: Elements whose content is text of another kind, up to their end tag.
RAW = {
    "script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object", "annotation",
    "annotation-xml",
}
#: Elements that never hold the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
#: Elements within a line of text; all others end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "math", "mi", "mn", "mo", "ms", "mtext", "mrow", "mfrac", "msqrt", "mroot", "msub", "msup",
    "msubsup", "munder", "mover", "munderover", "mtable", "mtr", "mtd", "mstyle", "mspace", "mpadded", "semantics",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks of text, as against containers of blocks.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "dt", "dd", "figcaption", "caption"}
#: A start tag here ends an open element of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Words of classes and ids that mark parts beside the article, and those that may stand with them.
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|cookies?|consent"
    r"|notices?|alert|popup|modal|newsletter|subscri\w+|signup|share|sharing|social|related|recommend\w*|comments?"
    r"|commentlist|disqus|respond|repl(?:y|ies)|footer|header|masthead|widgets?|toolbar|pagination|pager|login|search"
    r"|copyright|disclaimer|gdpr|teaser"
)
LAYOUT_WORD = re.compile(
    r"\d*|[a-z]|left|right|top|bottom|upper|lower|main|site|page|global|local|inner|outer|primary|secondary|mobile|desktop"
    r"|bar|box|block|area|section|region|row|col|column|wrap|wrapper|container|holder|panel|inline|sticky|fixed|list|item"
    r"|items|links?|buttons?|btn|icons?|form|thread|count|title|text|content|user|reader|posts?|articles?|stories|sign|up|side"
)
LAYOUT_NAME = re.compile(r"^(?:has|with|no|without|is)[-_]")


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    containers: tuple[str, ...]  # paths of all containers around it, outermost first


@dataclass
class _Element:
    tag: str
    path: str
    aside: bool
    container: bool
    chain: tuple[str, ...] = field(default=())


def names_an_aside(name: str) -> bool:
    """Whether a class or id like ``share-buttons`` names a part beside the article; ``social-history`` doesn't."""
    words = re.split(r"[-_]+", name)
    marks = [bool(ASIDE_WORD.fullmatch(w)) for w in words]
    return name == "side-bar" or any(marks) and all(m or LAYOUT_WORD.fullmatch(w) for m, w in zip(marks, words))


def _names(attributes: str) -> tuple[str, bool]:
    """The generalised first class of an element, and whether it lies beside the article."""
    first, aside = "", False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), next((v for v in values if v), "").lower()
        if name in ("class", "id"):
            words = [w for w in value.split() if not LAYOUT_NAME.match(w)]
            aside = aside or any(map(names_an_aside, words))
            if name == "class" and words and not first:
                first = "." + re.sub(r"\d+", "0", words[0])
        elif name == "role":
            aside = aside or value in ASIDE_ROLES
        elif name == "hidden":
            aside = True
        elif name == "aria-hidden":
            aside = aside or value == "true"
        else:
            aside = aside or "display:none" in value.replace(" ", "")
    return first, aside


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page outside menus, forms, notices and the like."""
    page = page or ""
    stack = [_Element("", "", False, True, ("",))]
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text and not stack[-1].aside:
                blocks.append(Block(text, linked, stack[-1].chain))
            parts.clear()
        linked = 0

    while at < len(page):
        found = MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece and not stack[-1].aside:
            parts.append(piece)
            linked += len(piece) if in_link else 0
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else (len(page) if tag in ("script", "style") else at)
            continue
        if tag == "a":
            in_link = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in EMPTY:
            continue
        if tag in SELF_CLOSING or stack[-1].tag == "p":
            ends = {tag, "p"} if tag in SELF_CLOSING else {"p"}
            if stack[-1].tag in ends:
                stack.pop()
        above = stack[-1]
        first, aside = _names(attributes) if attributes else ("", False)
        aside = above.aside or tag in ASIDE or (aside and tag not in ("html", "body", "main", "article"))
        container = tag not in LEAVES
        path = f"{above.path}/{tag}{first}" if container else above.path
        stack.append(_Element(tag, path, aside, container, (*above.chain, path) if container else above.chain))
    end_block()
    return blocks


def running_text(blocks: list[Block]) -> dict[str, int]:
    """How many characters of text outside links each container holds, by path."""
    held: dict[str, int] = {}
    for block in blocks:
        for path in set(block.containers):
            held[path] = held.get(path, 0) + max(0, len(block.text) - 2 * block.linked)
    return held


def best_container(blocks: list[Block]) -> str | None:
    """The path of the innermost container around all running text.

    An article element, or else a main element, with half of the text is enough.
    """
    held = running_text(blocks)

    def score(path: str) -> tuple:
        tag = path.rpartition("/")[2].partition(".")[0]
        marked = {"article": 2, "main": 1}.get(tag, 0) if 2 * held[path] >= held[""] > 0 else 0
        return marked, held[path], path.count("/"), path

    return max(held, key=score, default=None)


def extract(page: str | None, paths: list[str]) -> str:
    """The blocks in that of ``paths`` that holds most running text, or else in the page's own best container."""
    blocks = blocks_of(page)
    held = running_text(blocks)
    present = [p for p in paths if p in held]
    chosen = max(present, key=held.__getitem__) if present else best_container(blocks)
    return "\n\n".join(b.text for b in blocks if chosen in b.containers)


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each page (empty if there is none).

    Pages without a usable address count as one host.  Null or empty pages
    have no vote and an empty text; repeated pages vote each.  A column named
    ``text`` is replaced.
    """
    names = without(pages, "text").columns
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(carried(pages), F.col(html_column).alias("html"), host.alias("host"))

    @F.pandas_udf("string")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([best_container(blocks_of(page)) for page in batch], dtype=object)

    votes = rows.select("host", vote("html").alias("path")).where("path is not null")
    counts = staged(votes.groupBy("host", "path").agg(F.count("*").alias("votes")), "page-votes")
    total = counts.groupBy("host").agg(F.sum("votes").alias("total"))
    ranked = counts.join(total, "host").where(F.col("votes") >= MIN_VOTE_SHARE * F.col("total"))
    winners = ranked.groupBy("host").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path"))), lambda x: x["path"]).alias("paths")
    )

    @F.pandas_udf("string")
    def text_of(page: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([extract(h, [] if p is None else list(p)) for h, p in zip(page, paths)], dtype=object)

    joined = rows.join(staged(winners, "host-paths"), "host", "left")
    return joined.select(*restored(names), text_of("html", "paths").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages, found through the template that pages of one host share.

Elements and blocks of text that occur equally often on every page of a host
form a class. Large classes that occur on most pages are the host's template;
what differs from page to page fills its slots. A page's main text is what
stands in the slots, in page order, with the repeated text among it, such as
headings that every article has. A box of repeated text alone is no part of
the article. Names of elements are a hint where a slot holds something else
than the article, such as a menu or an advertisement.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import BROADCAST_ROWS, sized_side, table

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that seldom hold the article, by tag and by words in class, id or role.
ASIDE_TAGS = set("nav header footer aside form button dialog menu head".split())
ASIDE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent "
                  "disclaimer footer form header masthead menu modal nav navbar navigation newsletter notice popup promo "
                  "promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: How surely an element is an aside. One that only may be, as "article-header", loses no more than its blocks of mere links.
NO, MAYBE, YES = range(3)
#: Pages from which a host's template is told: two that share a text may be copies as well.
LEAST_PAGES = 3
#: Opening one of these closes an open one of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
_BOUND = set("article aside body div dl footer form header html main nav ol section table ul".split())


_HEADINGS = {f"h{i}" for i in range(1, 7)}


class Part(NamedTuple):
    """An element begun (``text`` is empty) or a block of text."""
    place: int
    """Number of the path of elements, equal for equal paths on every page."""
    aside: bool
    text: str
    box: int
    """The innermost box, such as a ``div`` or a list, that is or holds it; 0 is the page."""
    outer: int | None
    """The box around that box."""
    heading: bool


class _Element(NamedTuple):
    tag: str
    place: int
    aside: int
    box: int
    outer: int | None


def _parts(page: str) -> Iterator[Part]:
    """Elements and blocks of text in page order. The time taken doesn't depend on how deep elements are nested."""
    stack = [_Element("", 0, NO, 0, None)]
    open_tags: Counter[str] = Counter()
    words: list[str] = []
    linked, plain, boxes = False, False, 0

    def flush() -> Iterator[Part]:
        nonlocal plain
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            top = stack[-1]
            yield Part(top.place, top.aside > (MAYBE if plain else NO), text, top.box, top.outer, top.tag in _HEADINGS)
        plain = False

    def close(tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``within`` comes first."""
        if any(open_tags[tag] for tag in tags):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in tags:
                    open_tags.subtract(element.tag for element in stack[i:])
                    del stack[i:]
                    return
                if stack[i].tag in within:
                    return

    for _, closing, tag, rest, text in _PART.findall(page):
        if text:
            words.append(html.unescape(text))
            plain = plain or not linked and not text.isspace()
            continue
        tag = tag.lower()
        if tag == "a":
            linked = not closing
        if tag == "br":
            words.append(" ")
        if not tag or tag in INLINE and not (tag != "br" and _aside(tag, rest) == YES):
            if not (closing and open_tags[tag]):
                continue
        yield from flush()
        if closing:
            close({tag}, set())
            continue
        close(SIBLINGS.get(tag, {"p"} if tag in _BOUND or tag in _HEADINGS else set()), _BOUND)
        names, top = ".".join(sorted(_names(rest))), stack[-1]
        aside = max(top.aside, _aside(tag, rest))
        # A header within an article holds its title, and so does a main heading anywhere.
        if tag in ("main", "article", "h1") or tag == "header" and (open_tags["article"] or open_tags["main"]):
            aside = NO
        box, outer = top.box, top.outer
        if tag in _BOUND:
            boxes += 1
            box, outer = boxes, top.box
        element = _Element(tag, _token(top.place, "element", f"{tag}.{names}"), aside, box, outer)
        yield Part(element.place, aside == YES, "", box, outer, tag in _HEADINGS)
        if not (tag in VOID or rest.endswith("/") and tag not in _BOUND):
            stack.append(element)
            open_tags[tag] += 1
    yield from flush()


def _names(attributes: str) -> set[str]:
    """Words of the names; those of one name stay joined by hyphens."""
    if "=" not in attributes:
        return set()
    found = (re.sub(r"[^a-z]+", "-", name).strip("-") for value in _NAMES.findall(attributes) for name in value.lower().split())
    return {name for name in found if name}


def _aside(tag: str, attributes: str) -> int:
    if tag in ASIDE_TAGS:
        return YES
    if tag in ("html", "body"):
        return NO
    names = [set(name.split("-")) for name in _names(attributes)]
    return YES if any(n <= ASIDE_NAMES for n in names) else MAYBE if any(n & ASIDE_NAMES for n in names) else NO


def _token(place: int, kind: str, content: str) -> int:
    """Number of an element or a block of text at its place that is the same on every page."""
    name = f"{place} {kind} {content}".encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big", signed=True)


def page_tokens(page: str) -> list[tuple[int, bool, int, int]]:
    """``(token, is text, times, content)`` of the page's elements and blocks of text outside asides.

    ``content`` is equal on pages with all the same text.
    """
    parts = [part for part in _parts(page) if not part.aside]
    times = Counter((_token(part.place, "text", part.text), True) if part.text else (part.place, False) for part in parts)
    content = _token(0, "page", "\n".join(part.text for part in parts if part.text))
    return [(token, is_text, n, content) for (token, is_text), n in times.items()]


def slot_text(page: str, template: set[int]) -> str:
    """Text of the article in page order, a block per line: what fills the slots of ``template``, and repeated text among it."""
    outer: dict[int, int | None] = {0: None}
    texts = []
    for part in _parts(page):
        if part.text and not part.aside:
            texts.append(part)
        outer.setdefault(part.box, part.outer)
    return "\n".join(part.text for part in (_article(texts, outer, template) if template else texts))


def _article(texts: list[Part], outer: dict[int, int | None], template: set[int]) -> Iterator[Part]:
    """The blocks that fill slots, and those of the template that belong to them.

    Repeated text belongs to the slots right beside it in its box. A repeated
    heading also belongs to slots in boxes below its own; in a box of mere
    headings it counts as part of the box around, if it stands between slots.
    """
    fills = [_token(part.place, "text", part.text) not in template for part in texts]
    slots = [at for at, own in enumerate(fills) if own]
    beside = {texts[at].box for at in slots}
    above = _enclosing(beside, outer)
    worded = _enclosing((part.box for part in texts if not part.heading), outer)
    owner: dict[int, int] = {}
    for box, around in outer.items():
        owner[box] = box if box in worded or around is None else owner[around]
    for at, part in enumerate(texts):
        box = owner[part.box]
        if part.box in beside or part.heading and box in above and (box == part.box or slots[0] < at < slots[-1]):
            yield part


def _enclosing(boxes: Iterable[int], outer: dict[int, int | None]) -> set[int]:
    """``boxes`` and all boxes around them."""
    found: set[int] = set()
    for box in boxes:
        while box is not None and box not in found:
            found.add(box)
            box = outer[box]
    return found


def host_templates(pages: DataFrame, frame_share: float = 0.8) -> DataFrame:
    """``(host, template)``: the blocks of text that belong to each host's template.

    The vector of a token's occurrences over a host's pages is summed up in
    one random number per page, so equal sums mean equal vectors and no list
    of pages is kept. A class belongs to the template if it has more than one
    token and occurs on at least ``frame_share`` of the pages. Text of pages
    that are all copies of one another is no template.
    """
    names = ("token", "is_text", "times", "content")
    kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int64())

    @F.arrow_udf("array<struct<token:long,is_text:boolean,times:long,content:long>>")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, t)) for t in page_tokens(p.as_py() or "")] for p in texts], pa.list_(pa.struct(list(zip(names, kinds)))))

    sizes = sized_side(pages.where("html is not null").groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
                       .where(F.col("all_pages") >= LEAST_PAGES))
    found = (pages.join(sizes, "host", "left_semi")
             .select("host", F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 24)).alias("mark"), F.explode(tokens("html")).alias("t"))
             .select("host", "mark", "t.*"))
    vectors = found.groupBy("host", "token", "is_text").agg(
        F.sum(F.col("mark") * F.col("times")).alias("vector"), F.count(F.lit(1)).alias("pages"),
        (F.min("content") != F.max("content")).alias("differ"))
    # Few tokens of a host are on most of its pages, however many pages it has.
    frequent = (vectors.join(sizes, "host").where(F.col("pages") >= frame_share * F.col("all_pages"))
                .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("host", "vector"))))
    return (frequent.where(F.col("is_text") & F.col("differ") & (F.col("members") > 1))
            .groupBy("host").agg(F.collect_list("token").alias("template")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``text``, the main text; a column of that name is replaced.

    Null or empty html gives an empty text. Pages without a readable url
    share one template. Repeated rows get equal texts.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([slot_text(p.as_py() or "", set(t.as_py() or ())) for p, t in zip(pages, templates)], pa.string())

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.withColumn("_host", host)
    templates = host_templates(pages.select(F.col("_host").alias("host"), "page_id", "url", "html")).select(
        F.col("host").alias("_of"), F.col("template").alias("_template")).checkpoint()
    if (templates.agg(F.sum(F.size("_template") + 1)).first()[0] or 0) <= BROADCAST_ROWS:
        templates = F.broadcast(templates)
    return (pages.join(templates, F.col("_host") == F.col("_of"), "left")
            .withColumn("text", text("html", "_template")).drop("_host", "_of", "_template"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page, with its length."""
    return extract_text(table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

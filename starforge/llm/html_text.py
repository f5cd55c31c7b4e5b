"""Main text of web pages, by wrappers inferred for each host.

The pages of a host come from a few templates. Each page is read as a stream of
elements, in which neighbours of one kind become a repeated group and every text
a slot. Streams of one host are then aligned one after another: elements that
both have are matched in order, and what only one has becomes an optional group.
The result is a wrapper, a regular expression without unions, such as
``body(nav(ul(li+)) div.ad? article(h1 p+) footer)``. Its slots are sorted once
for each host into main text and the rest.

A text that most pages with a slot have there is shared. An element whose texts are all
shared belongs to the template, as menus and notices do, and is no main text under
whatever class name. Shared headings and sentences among a page's own texts stay,
and so does all that stands in an article. Pages can be copies of
each other, with another advertisement perhaps. So those with the same article, or
without one the same longest text, count as one page.

Articles order their elements in endless ways, so a wrapper that gets long is
folded into a repeated group of optional elements, as in ``article(h1+? p+? ul+?)``.
It then has each label once under one parent, however many pages it is made from.

Wrappers are inferred from all pages. Each batch aligns its own pages of a host
before the shuffle, a large host's wrappers are then aligned in several groups, and
the groups' wrappers last. The slots found don't depend on the order.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starforge.llm.common import broadcast_if_small, cut, text_or_empty

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    r"""|<(script|style|noscript|template|textarea|iframe|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*+(?:>|\Z)|<[/!?]?\Z""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same group ends, if their end tag is missing.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ENDS = {k: frozenset([*v.split(), "p"]) for k, v in ENDS.items()}
ASIDE = frozenset("head nav header footer aside form button select dialog menu".split())
#: Words in class, id or role that mark what isn't the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice alert menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar header footer comment comments related share sharing social newsletter subscribe popup modal search complementary contentinfo".split())
MAIN = ("article", "main")
#: Elements that are never asides, whatever their class says of the page's layout or topics.
WHOLE = ("html", "body", *MAIN)
TEXTS = pa.list_(pa.struct({"page": pa.int64(), "slot": pa.int64(), "text": pa.int64()}))
DEPTH = 40
GROUPS = 64
#: Different pages that must share a text before it can belong to the template.
SHARED = 3
#: Elements that hold one piece of a running text. Whether they are template depends on what stands around them.
PIECES = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th tr pre blockquote figcaption caption summary".split())
#: Elements under one parent beyond which those of the same label become one.
WIDE = 32


@lru_cache(maxsize=4096)
def label(tag: str, attributes: str) -> str:
    """The element's name with the words of its class, id and role, without numbers."""
    said = " ".join(m[2] for m in ATTRIBUTE.finditer(attributes)).lower()
    return ".".join([tag, *sorted(set(re.findall(r"[a-z]+", said)))])


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """(path of elements, text) for each block of a page in order; text is None where an element begins."""
    path: list[str] = []
    begun: Counter[str] = Counter()  # tags in path, so that a stray end tag needs no search
    parts: list[str] = []
    at = 0

    def end() -> str:
        ended = path.pop().partition(".")[0]
        begun[ended] -= 1
        return ended

    for token in TOKEN.finditer(html):
        parts.append(html[at: token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower().replace(".", "-")  # a dot ends the tag in a label
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        yield tuple(path[:DEPTH]), " ".join(unescape("".join(parts)).split())
        parts = []
        if token[2]:
            while begun[tag] and end() != tag:
                pass
        else:
            ended = ENDS.get(tag, ("p",))
            while path and path[-1].partition(".")[0] in ended:
                end()
            if tag not in EMPTY:
                path.append(label(tag, token[4]))
                begun[tag] += 1
                if len(path) <= DEPTH:
                    yield tuple(path), None
    parts.append(html[at:])
    yield tuple(path[:DEPTH]), " ".join(unescape("".join(parts)).split())


#: An element of a wrapper: label, marks ("+" repeated, "?" optional, "#" holds text), elements in it.
Element = list


def stream(html: str) -> Element:
    """One page as a wrapper of its own."""
    return stream_of(blocks(html))


def stream_of(page: Iterable[tuple[tuple[str, ...], str | None]]) -> Element:
    root: Element = ["", "", []]
    inside = [root]
    for path, text in page:
        if text is None:
            del inside[len(path):]
            inside.append([path[-1], "", []])
            inside[-2][2].append(inside[-1])
        elif text:
            inside[len(path)][1] = mark(inside[len(path)][1], "#")
    return grouped(root)


def grouped(element: Element) -> Element:
    """Fold elements, or runs of up to four, that follow others of the same labels into repeated groups."""
    done: list[Element] = []
    for each in map(grouped, element[2]):
        done.append(each)
        for n in range(1, 5):
            if len(done) >= 2 * n and [x[0] for x in done[-n:]] == [x[0] for x in done[-2 * n: -n]]:
                merged = [align(x, y) for x, y in zip(done[-2 * n: -n], done[-n:])]
                done[-2 * n:] = [[name, mark(marks, "+"), inside] for name, marks, inside in merged]
                break
    return [element[0], element[1], folded(done)]


def folded(elements: list[Element]) -> list[Element]:
    """The same elements, or one optional and repeated element for each label if they are more than ``WIDE``."""
    if len(elements) <= WIDE:
        return elements
    of_label: dict[str, Element] = {}
    for each in elements:
        of_label[each[0]] = align(of_label[each[0]], each) if each[0] in of_label else each
    return [[name, mark(marks, "+?"), inside] for name, marks, inside in of_label.values()]


def mark(marks: str, new: str) -> str:
    return "".join(sorted({*marks, *new}))


def align(one: Element, two: Element) -> Element:
    """The wrapper of both: elements matched in order, the others optional."""
    if one == two:
        return one
    a, b = one[2], two[2]
    both = []
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            both += [align(x, y) for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            both += [[name, mark(marks, "?"), inside] for name, marks, inside in a[a0:a1] + b[b0:b1]]
    return [one[0], mark(one[1], two[1]), folded(both)]


def wrapper_of(streams: Iterable[str]) -> str:
    """One wrapper, as JSON, for streams or wrappers given as JSON."""
    return json.dumps(reduce(align, map(json.loads, sorted(streams))))


def has_aside_word(name: str) -> bool:
    tag, *said = name.split(".")
    if re.fullmatch("h[1-6]", tag):  # a heading may be called a header
        said = [word for word in said if word != "header"]
    return tag not in WHOLE and not ASIDE_WORDS.isdisjoint(said)


def holds_whole(element: Element) -> bool:
    """Whether an article, or another element that is never an aside, is somewhere in this one."""
    return any(x[0].partition(".")[0] in WHOLE or holds_whole(x) for x in element[2])


def slots(wrapper: Element) -> tuple[list[str], list[str]]:
    """Paths of the text slots in an article, and of those outside one; asides are in neither.

    An element that holds an article is no aside for its class, as in
    ``div.with-sidebar(article aside)``.
    """
    inner, outer = set(), set()
    work = [(wrapper, (), False)]
    while work:
        element, path, main = work.pop()
        name, marks, inside = element
        if name.partition(".")[0] in ASIDE or has_aside_word(name) and not holds_whole(element):
            continue
        path, main = (*path, name), main or name.partition(".")[0] in MAIN
        if "#" in marks:
            (inner if main else outer).add("/".join(path[1:]))
        work += [(x, path, main) for x in inside]
    return sorted(inner), sorted(outer)


@lru_cache(maxsize=4096)
def marked_above(path: str) -> tuple[bool, int]:
    """Whether a slot is in an article rather than just in main, and how many elements around it have an aside's class."""
    names = path.split("/")
    return any(x.partition(".")[0] == "article" for x in names), sum(map(has_aside_word, names))


def digest(*parts: str) -> int:
    return xxh64_intdigest("\n".join(parts)) - (1 << 63)


def placed_texts(page: Iterable[tuple[tuple[str, ...], str | None]]) -> tuple[int, set[tuple[int, int]]]:
    """What tells a page from others, and (slot, text in it) for each of its texts, all as digests."""
    found = [("/".join(path), text) for path, text in page if text]
    article = [t for p, t in found if in_main(p)]
    return digest(*article or [max((t for _, t in found), key=lambda t: (len(t), t), default="")]), {(digest(p), digest(p, t)) for p, t in found}


@lru_cache(maxsize=4096)
def in_main(path: str) -> bool:
    return any(x.partition(".")[0] in MAIN for x in path.split("/"))


def own_texts(page: Iterable[tuple[tuple[str, ...], str | None]], shared: frozenset[int]) -> Iterator[tuple[str, str]]:
    """(slot, text) without the texts of elements outside articles that hold shared texts alone."""
    found, own, inside = [], set(), [0]
    for number, (path, text) in enumerate(page, 1):
        if text is None:
            del inside[len(path):]
            inside.append(number)
        elif text:
            depth = len(path)
            while depth and path[depth - 1].partition(".")[0] in PIECES:
                depth -= 1
            slot = "/".join(path)
            found.append((slot, text, inside[depth]))
            if digest(slot, text) not in shared or any(x.partition(".")[0] == "article" for x in path):
                own.add(inside[depth])
    return ((slot, text) for slot, text, element in found if element in own)


def main_text(html: str, inner: frozenset[str], outer: frozenset[str], template: frozenset[int] = frozenset()) -> str:
    """The texts in article slots, one line each; those of other slots for a page that has no article text.

    Comments and teasers can be articles too. So where some articles of a page are
    in more elements with an aside's class than others, only the others count.
    ``template`` has the digests of texts, with their slots, that the host's pages share.
    """
    found = list(own_texts(blocks(html), template))
    if article := [(*marked_above(p), t) for p, t in found if p in inner]:
        most = min((n for of_article, n, _ in article if of_article), default=DEPTH)
        return "\n".join(t for _, n, t in article if n <= most)
    return "\n".join(t for p, t in found if p in outer)


def wrappers(pages: DataFrame) -> DataFrame:
    """host, wrapper (as JSON) and template (digests of its texts, or null) from rows of host and html."""
    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = defaultdict(set), defaultdict(set)
            for host, html in zip(batch["host"].to_pylist(), batch["html"]):
                page = list(blocks(html.as_py()))
                found[host].add(json.dumps(stream_of(page)))
                name, placed = placed_texts(page)
                texts[host].update((name, *x) for x in placed)
            yield pa.RecordBatch.from_arrays([
                pa.array(found, pa.string()), pa.array(map(wrapper_of, found.values()), pa.string()),
                pa.array([[dict(zip(("page", "slot", "text"), x)) for x in texts[host]] for host in found], TEXTS)], ["host", "wrapper", "texts"])

    def aligned(group: pa.Table) -> pa.Table:
        return pa.table({"host": group["host"][:1].cast(pa.string()), "wrapper": pa.array([wrapper_of(group["wrapper"].to_pylist())])})

    read = cut(pages.mapInArrow(streams, "host string, wrapper string, texts array<struct<page: long, slot: long, text: long>>"))
    found = read.select("host", "wrapper").distinct()
    parts = found.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS)).alias("part")).applyInArrow(aligned, "host string, wrapper string")
    whole = parts.groupBy("host").applyInArrow(aligned, "host string, wrapper string")
    return whole.join(templates(read.select("host", F.inline("texts"))), "host", "left")


def templates(texts: DataFrame) -> DataFrame:
    """host and template: the texts that at least half of the different pages with their slot have, and ``SHARED`` at least."""
    pages = texts.select("host", "slot", "page").distinct().groupBy("host", "slot").agg(F.count(F.lit(1)).alias("pages"))
    shared = texts.distinct().groupBy("host", "slot", "text").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= SHARED)
    return shared.join(pages.filter(F.col("pages") >= SHARED), ["host", "slot"]).filter(F.col("n") * 2 >= F.col("pages")).groupBy("host").agg(
        F.collect_list("text").alias("template"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """id, url and text of each page: its main text, a line for each block, "" if there is none.

    Null html counts as empty. Pages without a URL share one wrapper. Elements
    nested more than 40 deep count as part of the one at that depth. Repeated
    rows are extracted alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("address"), host.alias("host"), text_or_empty(html_col).alias("html"))
    known = cut(wrappers(rows.select("host", "html")).select("host", "wrapper", F.array_join(F.col("template").cast("array<string>"), " ").alias("template")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1000)
        def chosen(wrapper: str, template: str | None) -> tuple[frozenset, ...]:
            return *map(frozenset, slots(json.loads(wrapper))), frozenset(map(int, (template or "").split()))

        for batch in batches:
            texts = [main_text(html.as_py(), *chosen(wrapper.as_py(), template.as_py()))
                     for html, wrapper, template in zip(batch["html"], batch["wrapper"], batch["template"])]
            yield pa.record_batch([batch["page"], batch["address"], pa.array(texts, pa.string())], [id_col, url_col, "text"])

    kinds = dict(rows.dtypes)
    return rows.join(broadcast_if_small(known, 10_000), "host").select("page", "address", "html", "wrapper", "template").mapInArrow(
        run, f"`{id_col}` {kinds['page']}, `{url_col}` {kinds['address']}, text string")

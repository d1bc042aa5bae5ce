"""Main text of web pages by wrappers that are inferred for each host.

Pages of one host come from a few templates. Their token streams are aligned one after the other, element by
element: where two pages differ, the tokens become an optional part, a run of alike tokens becomes a repeated
part, and differing text becomes a slot. The result is a regular expression without alternatives that fits
every page of the host, its *wrapper*. Slots that belong to menus, adverts and the like, and text that the
template itself supplies, are left out; the text that a page has in the other slots is its main text.

Wrappers can be aligned with each other like pages. So each task reduces its pages to one wrapper a host
before anything is shuffled, and a host with very many pages costs no more than others.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from supplymart.llm.storage import stored, table
from supplymart.llm.words import chunks

#: Text that the same slot holds on so many pages of a host, and never any other, belongs to the template.
FIXED_PAGES = 5
#: Wrappers of one host are put together in so many groups first, then as a whole.
GROUPS = 32
#: Elements nested deeper count as part of the element at this depth.
DEEPEST = 60
#: Longer lists of parts become one repeated group of optional parts.
LONGEST = 100
_HOSTS_A_TASK = 5_000

# Elements whose content is never text of the page, and a tag with its quoted attribute values.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|iframe|object|svg|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
# An open element of the first kind ends where one of the others begins; a paragraph ends at every block.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "tr": {"tr", "tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"},
}
_APART = frozenset("nav header footer aside form menu dialog figcaption".split())
_MAIN = frozenset(("article", "main"))
_BOXES = frozenset(("div", "section"))
# Words in a class, id or role that name a part which is no main text.
_APART_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footers?"
    r"|masthead|menus?|modals?|nav(?:bar|igation)?|newsletter|notices?|popups?|promos?|promotion|recommended|related"
    r"|replies|respond|share|sharing|sidebars?|social|sponsor(?:ed|s)?|subscribe|toolbar|widgets?)(?:[^a-z]|$)"
)


class Element:
    """An element of a page: what it is called in a wrapper, and its text blocks and elements in order."""

    __slots__ = ("inner", "name", "tag")

    def __init__(self, tag: str, name: str):
        self.tag, self.name, self.inner = tag, name, []


def _name(tag: str, attributes: str) -> str:
    """Tag, class, id and role without digits, which mostly number things."""
    names = [re.sub(r"\d+", "", "".join(m.groups("")[1:])).lower().split() for m in _NAMES.finditer(attributes)]
    return " ".join([tag, *sorted({word for words in names for word in words})])


def page_elements(html: str) -> Element:
    """The blocks of a page as a tree. White space in a text block is one space, and empty blocks are left out."""
    root = Element("", "")
    stack, words, at = [root], [], 0

    def close_block() -> None:
        if words:
            text = " ".join(unescape("".join(words)).split())
            words.clear()
            if text:
                stack[-1].inner.append(text)

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            words.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag in _EMPTY:
            if tag == "hr":
                close_block()
            words.append(" ")
            continue
        close_block()
        if token[2]:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        while stack[-1].tag == "p" or tag in _ENDED_BY.get(stack[-1].tag, ()):
            stack.pop()
        if len(stack) < DEEPEST:
            element = Element(tag, _name(tag, token[4]) if token[4] else tag)
            stack[-1].inner.append(element)
            stack.append(element)
    words.append(html[at:])
    close_block()
    return root


# A wrapper is a list of parts: [name, optional, repeated, inner]. `inner` holds the parts of an element or of
# a group (named "()"); a text slot (named "#") has [text, pages] there, with null for text that differs.


def _joined(a: list, b: list, repeated: bool = False) -> list:
    """One part that fits what either of two parts with the same name fits."""
    if a[0] == "#":
        inner = [a[3][0] if a[3][0] == b[3][0] else None, a[3][1] + (0 if repeated else b[3][1])]
    else:
        inner = aligned(a[3], b[3])
    return [a[0], a[1] or b[1], repeated or a[2] or b[2], inner]


def _alike(a: list, b: list) -> bool:
    """Whether successive parts are a run of the same thing. Boxes that hold different things are not."""
    boxes = a[0].partition(" ")[0] in _BOXES and {p[0] for p in a[3]} != {p[0] for p in b[3]}
    return a[0] == b[0] != "()" and not boxes


def _repeats(parts: list) -> list:
    """Successive parts with the same names become one repeated part or group."""
    out: list = []
    for part in parts:
        if out and _alike(out[-1], part):
            out[-1] = _joined(out[-1], part, True)
            continue
        if out and out[-1][0] == "()" and _alike(out[-1][3][-1], part):
            # One more of what the group ends with.
            out[-1][3][-1] = _joined(out[-1][3][-1], part, True)
            continue
        out.append(part)
        names = [p[0] for p in out[-12:]]
        for size in range(2, len(names) // 2 + 1):
            if names[-size:] == names[-2 * size : -size]:
                group = aligned(out[-2 * size : -size], out[-size:])
                out[-2 * size :] = [["()", False, True, group]]
                break
            if len(names) > size and out[-size - 1][0] == "()" and names[-size:] == [p[0] for p in out[-size - 1][3]]:
                out[-size - 1 :] = [["()", out[-size - 1][1], True, aligned(out[-size - 1][3], out[-size:])]]
                break
    return out


def _regrouped(parts: list, other: list) -> list:
    """The parts with those that make up a repeated group of `other` put in such a group."""
    for names in [[p[0] for p in group[3]] for group in other if group[0] == "()"]:
        out: list = []
        for part in parts:
            out.append(part)
            if [p[0] for p in out[-len(names) :]] == names:
                out[-len(names) :] = [["()", False, True, out[-len(names) :]]]
        parts = out
    return parts


def aligned(a: list, b: list) -> list:
    """The parts of two wrappers or pages in one: those without a counterpart become optional."""
    if [p[0] for p in a] == [p[0] for p in b]:
        return [_joined(x, y) for x, y in zip(a, b, strict=True)]
    a, b, out = _regrouped(a, b), _regrouped(b, a), []
    names_a, names_b = [p[0] for p in a], [p[0] for p in b]
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, names_a, names_b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_joined(x, y) for x, y in zip(a[a0:a1], b[b0:b1], strict=True)]
        else:
            out += [[p[0], True, *p[2:]] for p in (*a[a0:a1], *b[b0:b1])]
    return out if len(out) <= LONGEST else _any_order(out)


def _any_order(parts: list) -> list:
    """A repeated group of optional parts, one for each name, that fits the parts in any order."""
    found: dict[str, list] = {}
    for name, _, repeated, inner in _places(parts):
        part = [name, True, repeated, inner]
        found[name] = _joined(found[name], part) if name in found else part
    return [["()", True, True, list(found.values())]]


def _places(parts: list) -> list:
    """The parts in order, with those of groups in place of the group."""
    return [p for part in parts for p in (_places(part[3]) if part[0] == "()" else [part])]


def page_wrapper(element: Element) -> list:
    """The wrapper of a single page."""
    parts = [
        ["#", False, False, [x if len(x) <= 200 else None, 1]] if isinstance(x, str) else [x.name, False, False, page_wrapper(x)]
        for x in element.inner
    ]
    found = _repeats(parts)
    return found if len(found) <= LONGEST else _any_order(found)


def _is_apart(name: str, within_main: bool) -> bool:
    tag, _, words = name.partition(" ")
    # An article's own header holds its headline.
    return (tag in _APART and not (tag == "header" and within_main)) or bool(words and _APART_WORDS.search(words))


def _wrapped_blocks(element: Element, parts: list, main: bool) -> Iterator[tuple[str, bool, bool]]:
    """Text blocks of a page in its wrapper's slots, with whether they are in an article and of the template."""
    places, at = _places(parts), 0
    where: dict[str, list[int]] = {}
    for k, part in enumerate(places):
        where.setdefault(part[0], []).append(k)
    for x in element.inner:
        name = "#" if isinstance(x, str) else x.name
        options = where.get(name)
        part = None
        if options:
            # The next place with this name; a repeated group begins again.
            at = next((k for k in options if k >= at), options[0])
            part = places[at]
            at += not part[2]
        if isinstance(x, str):
            yield x, main, part is not None and part[3][0] is not None and part[3][1] >= FIXED_PAGES
        elif not _is_apart(name, main):
            yield from _wrapped_blocks(x, part[3] if part else [], main or x.tag in _MAIN)


def main_text(html: str, wrapper: list) -> str:
    """The main text of a page whose host has the given wrapper."""
    blocks = list(_wrapped_blocks(page_elements(html), wrapper, False))
    in_main = [text for text, main, _ in blocks if main]
    own = [text for text, _, fixed in blocks if not fixed]
    # A page of which nothing but template text is left has that as its text.
    return "\n\n".join(in_main or own or [text for text, _, _ in blocks])


_WRAPPERS = "host string, part int, wrapper string"


def _wrapper_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among the pages of a task, or more if the task sees very many hosts."""
    part, found = TaskContext.get().partitionId(), {}

    def rows() -> pa.RecordBatch:
        columns = [pa.array(found, pa.string()), pa.array([part] * len(found), pa.int32())]
        columns.append(pa.array([json.dumps(w) for w in found.values()], pa.string()))
        return pa.RecordBatch.from_arrays(columns, ["host", "part", "wrapper"])

    for batch in chunks(batches, "html"):
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            own = page_wrapper(page_elements(html))
            found[host] = aligned(found[host], own) if host in found else own
        if len(found) >= _HOSTS_A_TASK:
            yield rows()
            found.clear()
    if found:
        yield rows()


def _one_wrapper(rows: pa.Table) -> pa.Table:
    wrappers = sorted(rows["wrapper"].to_pylist())
    whole = reduce(aligned, map(json.loads, wrappers))
    return pa.table([rows["host"][:1], rows["part"][:1], pa.array([json.dumps(whole)])], ["host", "part", "wrapper"])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host: columns `host` and `wrapper`, from columns `host` and `html`."""
    found = pages.select("host", "html").mapInArrow(_wrapper_batches, _WRAPPERS)
    found = found.withColumn("part", F.pmod("part", F.lit(GROUPS)))
    found = found.groupBy("host", "part").applyInArrow(_one_wrapper, _WRAPPERS)
    return found.groupBy("host").applyInArrow(_one_wrapper, _WRAPPERS).select("host", "wrapper")


@lru_cache(256)
def _parsed(wrapper: str) -> list:
    return json.loads(wrapper)


def _texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    rows = zip(pages, wrappers, strict=True)  # one page at a time: pages may be long
    return pa.array([main_text(page.as_py(), _parsed(wrapper.as_py())) for page, wrapper in rows], pa.string())


def url_host(url: str) -> Column:
    """The host of a URL in lower case; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def extract_texts(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The main text of each page: its id, `url`, `text` and `n_chars`, from `url` and `html`.

    Text blocks are joined by an empty line, with character references decoded. Pages with an article or main
    element have the text within; others the text outside of menus, headers, footers, sidebars, notices,
    adverts, forms and comments that is not the same on all pages of the host. Null and empty pages have an
    empty text. Pages without a host share a wrapper. Rows stay one to one, repeated ones too; an empty table
    gives an empty result, and other columns are not looked at.
    """
    html = F.coalesce("html", F.lit("")).alias("html")
    rows = pages.select(F.col(id_column).alias("id"), "url", url_host("url").alias("host"), html)
    wrappers = stored(host_wrappers(rows), "wrappers")
    text = arrow_udf(_texts, "string")("html", "wrapper").alias("text")
    found = rows.join(wrappers, "host").select(F.col("id").alias(id_column), "url", text)
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page of the `pages` table."""
    return extract_texts(table(spark, sf_dir, "pages"))

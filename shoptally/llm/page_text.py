"""Main texts of web pages by wrapper induction.

Some pages of each host are parsed into trees of containers, and the trees are aligned
by simple tree matching. What stays the same while the rest of the pages changes is
template; the smallest slot that holds all varying text is the article, unless pages
mark one themselves. Every page of the host is then aligned with that template. Parts that by their
tag or class are menus, adverts, forms and the like are never article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.tables import stored

#: Pages that a host's template is learned from: those with the smallest hashes, wherever the host's pages lie.
TEMPLATE_PAGES = 24
#: A part is template if this many pages, alike in it, differ elsewhere.
LEAST_PAGES = 3
#: An article or main element is taken for the main text if it holds this share of the varying text.
MAIN_SHARE = 0.7
#: Siblings beyond this number are taken together by label, as rows of a list are.
WIDE = 24
#: Containers nested deeper than this belong to the one around them.
DEEP = 80

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = set("script style noscript template head title iframe object svg canvas".split())
SIDE = set("nav footer aside form button select textarea dialog menu".split())
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr td th caption figcaption".split())
#: Words in a class or id that name side parts.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|notices?"
    r"|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|comments?|replies|disqus|login|search)(?:$|[\s_-])",
    re.IGNORECASE,
)


#: Names of reader comments. They are side parts however much they hold.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.IGNORECASE)
#: Names of containers around a whole page; a header in one is the page's, not the article's.
PAGE_NAMES = re.compile(r"(?:^|[\s_-])(?:wrap\w*|page|site|container|layout)(?:$|[\s_-])", re.IGNORECASE)
#: Blocks whose end tag may be left out, and the blocks that end them.
ENDED_BY = {
    "p": TEXT_BLOCKS | {"hr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}


class Part:
    """A container of a page: its label, and its texts and inner parts in order."""

    __slots__ = ("label", "names", "side", "items", "inner", "titled")

    def __init__(self, tag: str, names: str = "") -> None:
        # Numbers in a name tell one item from the next, not one kind of container from another.
        self.names, self.label = names, f"{tag}.{re.sub('[0-9]+', '#', names)}"
        self.side = tag in SIDE or bool(SIDE_NAMES.search(names))
        self.items: list[str | Part | None] = []  # None ends a text block
        self.inner: list[Part] = []
        self.titled = tag in ("article", "main")  # or holds such a part or a heading


class _Builder(HTMLParser):
    """Builds the tree. Unclosed tags end with their container; a stray end tag is ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Part("body")
        self.open = [("body", self.root)]
        self.skipped: list[str] = []
        self.named: list[Part] = []  # side parts by name alone

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SKIPPED or self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag == "br":
            self.open[-1][1].items.append(" ")
            return
        if tag in INLINE or tag in VOID - {"hr"} or tag in ("html", "body"):
            return
        is_text = tag in TEXT_BLOCKS or tag == "hr"
        last = self.open[-1][0]
        if last in ENDED_BY and (tag in ENDED_BY[last] or last == "p" and not is_text):
            self.open.pop()
        above = self.open[-1][1]
        above.items.append(None)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag in ("h1", "h2", "article", "main"):
            for _, part in self.open:
                part.titled = True
        if tag == "hr" or is_text and not SIDE_NAMES.search(names):
            return
        part = Part(tag, names)
        if tag == "header" and (above is self.root or PAGE_NAMES.search(above.names)):
            part.side = True
        if len(self.open) > DEEP and not part.side:
            self.open.append((tag, above))
            return
        if part.side and tag not in SIDE and tag != "header" and not COMMENT_NAMES.search(names):
            self.named.append(part)
        above.items.append(part)
        above.inner.append(part)
        self.open.append((tag, part))

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag) :]
            return
        if tag in TEXT_BLOCKS:
            self.open[-1][1].items.append(None)
            if self.open[-1][0] == tag:
                self.open.pop()
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.open[-1][1].items.append(None)
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.open[-1][1].items.append(data)


def parse(html: str | None) -> Part:
    """The tree of a page; null and empty pages have an empty one."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    # A name does not make a side part of what holds a heading or an article and nearly all of the text.
    for part in builder.named:
        if part.titled:
            part.side = False
            whole, own = (len("".join(blocks(p, set()))) for p in (builder.root, part))
            part.side = own < MAIN_SHARE * whole
    return builder.root


def blocks(part: Part, dropped: set[int]) -> list[str]:
    """The texts of a part block by block, without side parts and dropped ones."""
    out, text = [], []

    def end() -> None:
        joined = " ".join("".join(text).split())
        if joined:
            out.append(joined)
        text.clear()

    todo: list[str | Part | None] = [part]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            text.append(item)
        elif item is part or not (item.side or id(item) in dropped):
            todo += [None, *reversed(item.items), None]
    end()
    return out


class Slot:
    """A node of a host's template: its label, its constant text if it has one, and whether it is the article."""

    __slots__ = ("label", "inner", "constant", "main", "parts", "texts")

    def __init__(self, label: str, constant: int | None = None, main: bool = False, inner: list | None = None) -> None:
        self.label, self.constant, self.main = label, constant, main
        self.inner: list[Slot] = [Slot(*one) for one in inner or []]
        self.parts: dict[int, list[Part]] = {}  # by page, while the template is learned
        self.texts: dict[int, str] = {}

    def plain(self) -> list:
        return [self.label, self.constant, self.main, [slot.plain() for slot in self.inner]]


def text_of(parts: list[Part], dropped: set[int] = frozenset()) -> str:
    return "\n".join(text for part in parts for text in blocks(part, dropped))


def siblings(parts: list[Part]) -> list[list[Part]]:
    """The inner parts to align, in order: each by itself, or by label where there are very many."""
    inner = [x for part in parts for x in part.inner if not x.side]
    if len(inner) <= WIDE:
        return [[x] for x in inner]
    groups: dict[str, list[Part]] = {}
    for part in inner:
        groups.setdefault(part.label, []).append(part)
    return list(groups.values())


class Matching:
    """Simple tree matching of a page with a template: the order-keeping pairs that match most nodes."""

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], tuple[int, list[tuple[Slot, list[Part]]]]] = {}

    def match(self, slot: Slot, parts: list[Part]) -> tuple[int, list[tuple[Slot, list[Part]]]]:
        """How many nodes match below and at a slot and parts of its label, and the pairs right below them."""
        key = (id(slot), id(parts[0]))
        if key not in self.known:
            self.known[key] = self._match(slot.inner, siblings(parts))
        return self.known[key]

    def _match(self, slots: list[Slot], groups: list[list[Part]]) -> tuple[int, list[tuple[Slot, list[Part]]]]:
        if len(slots) > 2 * WIDE or len(groups) > WIDE:  # too many to try all: the first of each label
            first = {slot.label: slot for slot in reversed(slots)}
            pairs = [(first[g[0].label], g) for g in groups if g[0].label in first]
            return 1 + len(pairs), pairs
        best = [[0] * (len(groups) + 1) for _ in range(len(slots) + 1)]
        for i, slot in enumerate(slots):
            for j, group in enumerate(groups):
                size = self.match(slot, group)[0] if slot.label == group[0].label else 0
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size)
        pairs, i, j = [], len(slots), len(groups)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((slots[i], groups[j]))
        return 1 + best[-1][-1], pairs[::-1]


def add_page(root: Slot, page: int, body: Part) -> None:
    """Align a page with the template, which grows by what it has not seen."""
    matching, todo = Matching(), [(root, [body])]
    while todo:
        slot, parts = todo.pop()
        slot.parts[page], slot.texts[page] = parts, text_of(parts)
        pairs = matching.match(slot, parts)[1]
        of = {id(group[0]): inner for inner, group in pairs}
        at = 0
        for group in siblings(parts):
            inner = of.get(id(group[0]))
            if inner is None:
                inner = Slot(group[0].label)
                slot.inner.insert(at, inner)
            at = slot.inner.index(inner) + 1
            todo.append((inner, group))


def learn(pages: list[Part]) -> Slot:
    """The template of a host's pages, with the article and the constant parts marked."""
    root, distinct = Slot("body."), {}
    for page, body in enumerate(pages):
        add_page(root, page, body)
        distinct.setdefault(root.texts[page], page)
    varied = set(distinct.values())

    def is_template(slot: Slot, above: Slot) -> bool:
        own = [p for p in slot.texts if p in varied]
        return (
            len(own) >= LEAST_PAGES
            and len({slot.texts[p] for p in own}) == 1
            and len({above.texts[p] for p in own}) >= LEAST_PAGES
        )

    def size(slots: list[Slot]) -> int:
        return sum(len(text) for slot in slots for page, text in slot.texts.items() if page in varied)

    def is_marked(slots: list[Slot]) -> bool:
        todo = list(slots)
        while todo:
            one = todo.pop()
            if one.label.startswith(("article.", "main.")):
                return True
            todo += one.inner
        return False

    def hold_all(chosen: list[Slot], above: list[Slot]) -> bool:
        """Whether all that stands beside the chosen slots is template."""
        beside = {id(part) for a in above for s in a.inner if s in chosen or is_template(s, a) for ps in s.parts.values() for part in ps}
        left = ["\n".join(text_of(a.parts[p], beside) for a in above if p in a.parts) for p in varied]
        return not any(text.strip() for text in left) or (len(left) >= LEAST_PAGES and len(set(left)) == 1)

    main = [root]
    while size(main):
        # Parts of one label may share the article among them.
        open_slots: dict[str, list[Slot]] = {}
        for above in main:
            for slot in above.inner:
                if not is_template(slot, above):
                    open_slots.setdefault(slot.label, []).append(slot)
        largest = max(open_slots.values(), key=size, default=[])
        if size(largest) < MAIN_SHARE * size(main) or not (is_marked(largest) or hold_all(largest, main)):
            break
        main = largest
        if main[0].label.startswith(("article.", "main.")):
            break
    for slot in main:
        slot.main = True
    todo = [(root, slot) for slot in root.inner]
    while todo:
        above, slot = todo.pop()
        if is_template(slot, above):
            slot.constant = crc32(next(slot.texts[p] for p in slot.texts if p in varied).encode("utf-8", "replace"))
        todo += [(slot, inner) for inner in slot.inner]
    return root


def main_text(body: Part, template: Slot) -> str | None:
    """The text of a page's article by its host's template; None if the page has no such part."""
    main: list[Part] = []
    dropped: set[int] = set()
    matching, todo = Matching(), [(template, [body])]
    while todo:
        slot, parts = todo.pop()
        if slot.main:
            main += parts
        if slot.constant is not None and slot.constant == crc32(text_of(parts).encode("utf-8", "replace")):
            dropped |= {id(part) for part in parts}
        else:
            todo += reversed(matching.match(slot, parts)[1])
    return text_of(main, dropped) if main else None


def learn_template(pages: list[str | None]) -> str:
    """The template of a host's pages as text."""
    return json.dumps(learn([parse(html) for html in pages]).plain(), separators=(",", ":"))


@lru_cache(maxsize=256)
def _template(text: str) -> Slot:
    return Slot(*json.loads(text))


def extract(html: str | None, template: str) -> str:
    """The main text of a page. One that lacks its host's article part is judged by itself."""
    body = parse(html)
    found = main_text(body, _template(template))
    return (main_text(body, learn([body])) or "") if found is None else found


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and text, the page's main text.

    ``pages`` has page_id, url and html. Blocks are joined by line feeds; white space in a block is one
    blank. A page without main text, or without html, has an empty text. A page whose
    host has no others is judged by its own parts alone. Pages without a url count as one host.
    The text of a page depends on its host's pages alone, not on how they are spread over tasks.
    Repeated rows are extracted like any others. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:\w+:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # Each task first keeps its own smallest rows of a host, so few pages are shuffled here.
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id", "url"), "page_id", "url", "html")
    chosen = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TEMPLATE_PAGES)
    templates = chosen.groupBy("host").applyInPandas(_learn, "host string, template string")
    # Of stored templates Spark knows the size. It broadcasts them if they are small, so that no page is shuffled, and
    # else splits hosts with very many pages over tasks.
    return rows.join(stored(templates, "page-templates"), "host").select("page_id", "url", "html", "template").mapInPandas(
        _extract, "page_id long, url string, text string"
    )


def _learn(pages: pd.DataFrame) -> pd.DataFrame:
    ordered = pages.sort_values("rank")
    return pd.DataFrame({"host": [ordered["host"].iloc[0]], "template": [learn_template(ordered["html"].tolist())]})


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [extract(html, template) for html, template in zip(batch["html"], batch["template"])]
        yield batch[["page_id", "url"]].assign(text=texts)

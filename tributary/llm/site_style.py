"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of element styles.  A style whose
text repeats from page to page, or whose children always look alike, carries
little information: entropy measures both, and branches in which nothing is
informative are removed from every page.  Elements that name their purpose
(navigation, forms, adverts, comments and the like) go in any case, so pages
of small sites are cleaned too.  Only where such an element wraps nearly all of
a site's text, or the only article of a page, what it holds is judged instead.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
REMOVED = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video map nav menu header footer aside "
    "button select option textarea input dialog datalist".split())
#: Words of a class, id or role that name a purpose other than main text.
PURPOSES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside header masthead footer contentinfo complementary search form login signup newsletter "
    "subscribe cookie cookies consent notice notices alert popup modal overlay dialog social share sharing related recommended "
    "comment comments reply replies respond disqus pagination pager toolbar widget skip".split())
COMMENTS = frozenset("comment comments reply replies".split())
CONTENT = frozenset(("article", "main"))
_DEPTH = 512  # below this many elements, styles are no longer told apart by place; browsers nest no deeper either
_CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "option": {"select"}}


@dataclass(frozen=True)
class StyleRules:
    """Branches below ``min_importance`` are removed once a style occurs on
    ``min_pages`` different pages.  ``decay`` is the weight that a node's
    children have against the node itself, to the power of their number.  A
    style with over ``main_share`` of a site's different texts, by length, is
    never removed, nor is an element for its purpose if no more than that
    share lies outside."""

    min_importance: float = 0.4
    min_pages: int = 10
    decay: float = 0.9
    main_share: float = 0.2


@dataclass
class _Element:
    """An open element; ``content`` is the article or main element it lies in, ``path`` its style path."""

    tag: str
    removed: bool
    content: str
    purposes: tuple[str, ...] = ()
    path: str = ""
    depth: int = 0


@dataclass(frozen=True)
class Block:
    """A run of text between block elements, with the style path that leads to it.

    ``purposes`` are the paths of the elements around it that name a purpose.
    """

    path: str
    text: str
    removed: bool
    in_content: bool
    purposes: tuple[str, ...] = ()


def _names_purpose(tag: str, words: Iterable[str]) -> bool:
    """Whether an element's tag or names say that it isn't main text; only comments are articles too."""
    return tag == "form" or tag not in ("html", "body") and not (COMMENTS if tag in CONTENT else PURPOSES).isdisjoint(words)


def _purpose_words(names: str, in_content: bool) -> set[str]:
    """The words of an element's names that may tell its purpose.

    Inside an article a name must be made of such words alone ("ad-banner", not
    "section-header"), unless it speaks of comments.
    """
    parts = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
    return set().union(*(p for p in parts if not in_content or p <= PURPOSES or p & COMMENTS))


class PageBlocks(HTMLParser):
    """Reads a page, however broken, into text blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.blocks: list[Block] = []

    @classmethod
    def read(cls, html: str | None) -> list[Block]:
        page = cls()
        page.feed(html or "")
        page.close()
        page._end_block()
        return page.blocks

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            top = self.open[-1] if self.open else _Element("", False, "")
            self.blocks.append(Block(top.path, text, top.removed, bool(top.content), top.purposes))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, 0)  # as browsers do, whatever stands in <![...]>

    def _close(self, at: int) -> None:
        """Ends the open elements from number ``at`` on."""
        self.tags.subtract(e.tag for e in self.open[at:])
        del self.open[at:]

    def _close_to(self, tags: set[str], scope: set[str]) -> None:
        """Ends the innermost open element of ``tags``, unless one of ``scope`` lies inside it."""
        if not any(self.tags[t] for t in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in tags:
                self._end_block()
                self._close(at)
                return
            if self.open[at].tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID and tag in INLINE:
            return
        if tag not in INLINE:
            self._end_block()
            if tag in _CLOSES_P:
                self._close_to({"p"}, {"table", "td", "th", "button", "object"})
            if tag in _CLOSES:
                self._close_to(_CLOSES[tag], _SCOPES[tag])
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "style", "hidden", "aria-hidden")}
        names = " ".join(named.get(k, "") for k in ("class", "id", "role")).lower() if named else ""
        hidden = ("hidden" in named or named.get("aria-hidden") == "true"
                  or "display:none" in named.get("style", "").replace(" ", "").lower())
        above = self.open[-1] if self.open else _Element("", False, "")
        path, depth = above.path, above.depth
        purposes, purpose = above.purposes, _names_purpose(tag, _purpose_words(names, bool(above.content)) if names else ())
        if tag not in INLINE and depth < _DEPTH:
            style = ".".join((tag, *sorted(set(re.findall(r"[a-z]+", names))))) if names else tag
            path, depth = f"{path}/{style}" if depth else style, depth + 1
            if purpose:
                purposes += (path,)
        unwanted = tag in REMOVED and (tag != "header" or above.content != "article")  # an article's header has its title
        self.tags[tag] += 1
        self.open.append(_Element(tag, above.removed or unwanted or hidden or purpose and tag in INLINE,
                                  tag if tag in CONTENT else above.content, purposes, path, depth))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag == tag:
                    self.tags[tag] -= 1
                    del self.open[at]
                    return
                if self.open[at].tag not in INLINE:
                    return
        elif self.tags[tag]:
            self._end_block()
            self._close(max(i for i, e in enumerate(self.open) if e.tag == tag))
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)


def _digest(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _ancestors(path: str) -> Iterator[tuple[str, str]]:
    """Each style above ``path`` with the child that leads there."""
    while "/" in path:
        path, _, last = path.rpartition("/")
        yield path, last


def page_features(blocks: list[Block]) -> dict[tuple[str, str, int], int]:
    """What a page adds to its site's tree: the texts of each style and the
    order of each style's children, with their numbers of characters."""
    found: dict[tuple[str, str, int], int] = {}
    children: dict[str, list[str]] = {}
    above: dict[str, list[tuple[str, str]]] = {}
    for block in blocks:
        text = (block.path, "content", _digest(block.text))
        found[text] = found.get(text, 0) + len(block.text)
        children.setdefault(block.path, []).append("#text")
        for path, last in above.get(block.path) or above.setdefault(block.path, list(_ancestors(block.path))):
            children.setdefault(path, []).append(last)
    return found | {(path, "presentation", _digest(" ".join(order))): 0 for path, order in children.items()}


def noisy_branches(nodes: pd.DataFrame, rules: StyleRules) -> list[str]:
    """The topmost styles below which nothing is informative.

    ``nodes`` has path, kind, pages, importance and chars of one site.
    """
    by_kind = {k: g.set_index("path") for k, g in nodes.groupby("kind")}
    presentation, content = by_kind["presentation"], by_kind["content"]
    main = content.index[content["chars"] > rules.main_share * content["chars"].sum()]
    below: dict[str, list[str]] = {}
    for path in presentation.index:
        if "/" in path:
            below.setdefault(path.rpartition("/")[0], []).append(path)
    importance: dict[str, float] = {}
    noisy: dict[str, bool] = {}
    for path in sorted(presentation.index, key=lambda p: -p.count("/")):  # children first
        parts = [importance[p] for p in below.get(path, ())]
        own = [content.at[path, "importance"]] if path in content.index else []
        weight = rules.decay ** len(parts) if parts else 1.0
        inner = sum(parts + own) / len(parts + own)
        importance[path] = (1 - weight) * presentation.at[path, "importance"] + weight * inner
        noisy[path] = (importance[path] < rules.min_importance and presentation.at[path, "pages"] >= rules.min_pages
                       and path not in main and all(noisy[p] for p in below.get(path, ())))
    return sorted(p for p, bad in noisy.items() if bad and not ("/" in p and noisy.get(p.rpartition("/")[0])))


def wrappers(chars: Mapping[str, int], rules: StyleRules) -> list[str]:
    """The styles that name a purpose ("has-sidebar") but hold nearly all text, from the characters of each style."""
    total, inside = 0, {}
    for path, n in chars.items():
        styles = [s.split(".") for s in path.split("/")]
        if any(tag in REMOVED for tag, *_ in styles):
            continue
        total += n
        at = -1
        for tag, *words in styles:
            at = path.find("/", at + 1)
            if _names_purpose(tag, words):
                branch = path[:at] if at >= 0 else path
                inside[branch] = inside.get(branch, 0) + n
    return sorted(p for p, n in inside.items() if n >= (1 - rules.main_share) * total)


def site_noise(pages: DataFrame, rules: StyleRules = StyleRules(), url: str = "url", html: str = "html") -> DataFrame:
    """One row per host with either: ``noise``, its noisy style branches, and ``wrappers``.

    Pages with the same text count once, so copies do not make a text look
    like a template.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                blocks = PageBlocks.read(source)
                page = _digest("\n".join(b.text for b in blocks))
                rows += [(host, page, *feature, chars) for feature, chars in page_features(blocks).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, _FEATURE.types)], schema=_FEATURE)

    def judge(nodes: pd.DataFrame) -> pd.DataFrame:
        content = nodes[nodes["kind"] == "content"]
        return pd.DataFrame({"host": nodes["host"].iloc[:1], "noise": [noisy_branches(nodes, rules)],
                             "wrappers": [wrappers(dict(zip(content["path"], content["chars"])), rules)]})

    rows = pages.select(host_of(pages[url]).alias("host"), pages[html].alias("html")).where("host is not null and html is not null")
    seen = (rows.mapInArrow(features, "host string, page long, path string, kind string, feature long, chars long")
            .groupBy("host", "path", "kind", "feature", "page").agg(F.max("chars").alias("chars"))
            .groupBy("host", "path", "kind", "feature").agg(F.count("*").alias("n"), F.max("chars").alias("chars")))
    # With n of N occurrences each, features have the relative entropy 1 - sum(n log n) / (N log pages).
    sums = seen.groupBy("host", "path").agg(
        F.sum(F.when(F.col("kind") == "presentation", F.col("n"))).alias("pages"),
        *(F.sum(F.when(F.col("kind") == k, v)).alias(f"{k}_{name}") for k in ("content", "presentation")
          for name, v in (("n", F.col("n")), ("log", F.col("n") * F.log("n")), ("chars", F.col("chars")))))
    kinds = F.explode(F.array(*(
        F.struct(F.lit(k).alias("kind"), F.col(f"{k}_n").alias("n"), F.col(f"{k}_log").alias("log"), F.col(f"{k}_chars").alias("chars"))
        for k in ("content", "presentation")))).alias("node")
    entropy = F.when(F.col("pages") > 1, 1 - F.col("node.log") / (F.col("node.n") * F.log("pages"))).otherwise(1.0)
    nodes = (sums.select("host", "path", "pages", kinds).where("node.n is not null")
             .select("host", "path", "pages", "node.kind", "node.chars", entropy.alias("importance")))
    return nodes.groupBy("host").applyInPandas(judge, "host string, noise array<string>, wrappers array<string>").where(
        (F.size("noise") > 0) | (F.size("wrappers") > 0))


_FEATURE = pa.schema([("host", pa.string()), ("page", pa.int64()), ("path", pa.string()), ("kind", pa.string()),
                      ("feature", pa.int64()), ("chars", pa.int64())])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without a port."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def main_text(html: str | None, noise: list[str], wrapping: list[str] | None, rules: StyleRules = StyleRules()) -> str:
    """The main text, one line per block; empty if there is none.

    Where an article or main element holds text, only what it holds counts.
    Without ``wrapping``, the site's wrappers, the page's own are taken.
    """
    read = [b for b in PageBlocks.read(html) if not b.removed]
    if wrapping is None:
        chars: dict[str, int] = {}
        for b in read:
            chars[b.path] = chars.get(b.path, 0) + len(b.text)
        wrapping = wrappers(chars, rules)
    informative = [b for b in read if not any(b.path == n or b.path.startswith(n + "/") for n in noise)]
    depth = [sum(p not in wrapping for p in b.purposes) for b in informative]
    kept = [b for b, d in zip(informative, depth) if not d]
    inside = [b for b in kept if b.in_content]
    if not inside:  # an article in an element that names a purpose, unless it is a comment itself
        articles = [(d, b) for b, d in zip(informative, depth) if b.in_content and _outside_article(b)]
        inside = [b for d, b in articles if d == min(articles, key=lambda a: a[0])[0]]
    return "\n".join(b.text for b in inside or kept)


def _outside_article(block: Block) -> bool:
    """Whether all purposes around a block are named outside its article or main element."""
    last = max(i for i, style in enumerate(block.path.split("/")) if style.split(".")[0] in CONTENT)
    return all(p.count("/") < last for p in block.purposes)


def extract_main_text(pages: DataFrame, rules: StyleRules = StyleRules(), key: str = "page_id", url: str = "url",
                      html: str = "html") -> DataFrame:
    """One row per page: its key, url, ``text`` and ``n_chars`` (code points).

    A null page has no text.  A page without a URL belongs to no site and is
    judged by its own markup.  Repeated pages are extracted each.
    """
    noise = materialize(site_noise(pages, rules, url, html), "site-noise")
    rows = (pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].alias("html"), host_of(pages[url]).alias("host"))
            .join(noise, "host", "left").select("key", "url", "html", "noise", F.when(F.col("host").isNotNull(), F.coalesce("wrappers", F.array().cast("array<string>")))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, n or [], w, rules) for h, n, w in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["key", "url", "text", "n_chars"])

    kind = pages.schema[key].dataType.simpleString()
    return (rows.mapInArrow(extract, f"key {kind}, url string, text string, n_chars long")
            .withColumnsRenamed({"key": key, "url": url}))

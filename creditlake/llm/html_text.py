"""Main text of web pages: the article by its markup, or what a host does not repeat.

Pages that mark their article give its blocks. For the others, the token streams of all pages
of a host are searched for long runs that occur on several pages, by a suffix array cut at
the depth of the shortest run that counts: suffixes are dealt and grouped by host and their
first tokens, so those that agree at least that far are neighbours. Tokens covered by such
runs are boilerplate; the rest is the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.staging import staged
from creditlake.llm.url_filter import url_host

#: Tokens of the shortest run that counts as boilerplate if several pages have it.
RUN_TOKENS = 8
#: Elements that never hold article text.
DROPPED = frozenset(
    "head title script style noscript template svg nav footer aside form button select textarea iframe object menu dialog".split()
)
#: A class, id or role marks menus, headers, notices, adverts, forms or comments if it consists of these words,
_MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs buttons comment comments consent cookie cookies footer "
    "masthead menu nav navbar navigation newsletter notice notices popup promo sidebar sponsored subscribe".split()
)
#: alone or with these, which say only where or in what they are.
_PLACES = frozenset(
    "area bar block bottom box container content form global inner left list main module outer page panel right section share "
    "signup site slot social thread top user users widget wrap wrapper".split()
)
#: Elements whose content is no part of the page as shown, and names of those whose articles are comments.
_INERT = frozenset("head title script style noscript template svg select textarea iframe object".split())
_COMMENTS = frozenset({"comment", "comments"})
#: Elements whose text is a block of its own.
BLOCKS = frozenset(
    "address article blockquote body dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr li main ol p pre section table "
    "td th tr ul".split()
)
#: Tags at which a block ends: the elements dropped beside these lie within a line of text.
_BREAKS = BLOCKS | frozenset("head title nav footer aside form menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())
#: Elements that a stray end tag inside them does not close.
_HOLDERS = _TABLE_PARTS | {"article", "main"}
#: Elements whose ends are tracked; the others only inside a dropped element of their name.
_TRACKED = BLOCKS | DROPPED | _HOLDERS | {"center", "details", "fieldset", "hgroup", "summary"}
_HEAD_PARTS = frozenset("title script style noscript template base link meta".split())


def _implied_ends() -> dict[str, list[tuple[frozenset, frozenset]]]:
    """For each start tag, the open elements that it ends, and those beyond which it ends none."""
    paragraph = (frozenset({"p"}), _TRACKED)
    ends = {name: [paragraph] for name in _TRACKED - _TABLE_PARTS | {"table"}}
    around = _TRACKED - {"address", "div", "p"}
    for names in ({"li"}, {"dt", "dd"}):
        ends |= dict.fromkeys(names, [(frozenset(names), around), paragraph])
    table = frozenset({"table"})
    cell, row, group = ((frozenset(names.split()), table) for names in ("td th caption", "tr", "thead tbody tfoot"))
    return ends | dict.fromkeys(("td", "th"), [cell]) | {"tr": [cell, row]} | dict.fromkeys(group[0], [cell, row, group])


_IMPLIED_ENDS = _implied_ends()
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-z][a-z0-9:-]*)((?:\s*[^\s>\"'=]+|\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*)[^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", re.I)


def _marks(attributes: str | None, in_article: bool) -> set[str]:
    """Words by which an element's class, id or role marks it as no part of the text; `header` is one outside articles."""
    marks, found = _MARKS if in_article else _MARKS | {"header"}, set()
    for value in _NAMES.findall(attributes or ""):
        for name in value.strip("\"'").lower().split():
            words = set(re.split("[-_]+", name)) - {""}
            if words & marks and words <= marks | _PLACES:
                found |= words & marks
    return found


def _close(opened: list[str], names: frozenset | set, within: frozenset | tuple) -> None:
    """Close the innermost open element of these names, and all inside it, unless one of `within` is around it first."""
    for i in range(len(opened) - 1, -1, -1):
        if opened[i] in names:
            del opened[i:]
            return
        if opened[i] in within:
            return


def _follow(opened: list[str], closing: str, name: str, dropped: str) -> None:
    """Close the elements that a tag ends, also those whose own end tag is left out."""
    if closing:
        if name in _TRACKED or name == dropped:
            _close(opened, {name}, () if dropped or name in _HOLDERS else _HOLDERS)
    elif name == "body":
        opened.clear()
    else:
        if opened and opened[-1] == "head" and name not in _HEAD_PARTS:
            opened.pop()
        for names, within in _IMPLIED_ENDS.get(name, ()):
            _close(opened, names, within)


def page_blocks(html: str | None) -> tuple[list[str], list[str]]:
    """Text blocks inside the page's article or main element, and those outside, in page order.

    Menus, notices, adverts, forms and the like are in neither, unless they hold the page's main
    element, or its only articles and these are longer than the text elsewhere. An element without
    an end tag ends where HTML implies it, at the latest with the element around it.
    """
    html, kept = html or "", set()
    inside, outside, mains, articles = _parsed(html, kept)
    while mains:
        kept |= mains
        inside, outside, mains, articles = _parsed(html, kept)
    held, around = inside, outside
    while articles:
        kept |= articles
        held, around, _, articles = _parsed(html, kept)
    size = lambda blocks: sum(map(len, blocks))
    return (held, around) if size(held) - size(inside) > size(inside or outside) else (inside, outside)


def _parsed(html: str, kept: set[int]) -> tuple[list[str], list[str], set[int], set[int]]:
    """Blocks inside and outside articles, and where dropped elements start that hold a main element or the only articles.

    Elements that start at a place in `kept` are not dropped.
    """
    inside, outside, block, opened = [], [], [], []
    mains, articles, own_article, start, may_hold = set(), set(), False, 0, ()
    dropped, depth, article, at = "", 0, 0, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(block)).split())
        block.clear()
        if text:
            (inside if article else outside).append(text)

    for markup in _MARKUP.finditer(html):
        if not dropped:
            block.append(html[at : markup.start()])
        at = markup.end()
        closing, name, attributes = markup[2], (markup[3] or "").lower(), markup[4]
        if not name:
            continue
        _follow(opened, closing, name, dropped)
        opens = not closing and name not in VOID and not (name == "svg" and markup[0].endswith("/>"))
        if dropped and len(opened) > depth:
            if opens and (name in _TRACKED or name == dropped):
                opened.append(name)
            if opens and name in may_hold:
                (mains if name == "main" else articles).add(start)
            continue
        dropped = ""
        if name == "br":
            block.append(" ")
        if name in _BREAKS:
            end_block()
        if name in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
            own_article = own_article or name == "article"
        elif opens and name not in ("html", "body"):
            named = _marks(attributes, article > 0)
            if markup.start() not in kept and (name in DROPPED or name == "header" and not article or named):
                dropped, depth, start = name, len(opened), markup.start()
                may_hold = () if name in _INERT else ("main",) if named & _COMMENTS else ("main", "article")
        if opens and (name in _TRACKED or dropped):
            opened.append(name)
    if not dropped:
        block.append(html[at:])
    end_block()
    return inside, outside, mains, set() if own_article else articles


def _blocks(pages: DataFrame) -> DataFrame:
    """row, page_id, url, host, text (of the article, else null) and outside (blocks)."""
    schema = "row long, page_id long, url string, host string, text string, outside array<string>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, texts, rest = batch.slice(start, 256), [], []
                for html in part.column(4):
                    inside, outside = page_blocks(html.as_py())
                    texts.append("\n".join(inside) if inside else None)
                    rest.append(outside)
                columns = [*part.columns[:4], pa.array(texts, pa.string()), pa.array(rest, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "page_id", "url", "host", "text", "outside"])

    host = F.coalesce(url_host(F.col("url")), F.lit(""))
    rows = pages.select(F.xxhash64("page_id", "url", "html").alias("row"), F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    return rows.mapInArrow(parse, schema)


def _unrepeated(pages: DataFrame, run_tokens: int) -> DataFrame:
    """row and `unrepeated` text of pages without article, less the runs that several pages of their host share.

    Pages of a host with equal tokens are copies and count as one page.
    """
    open_hosts = pages.where("text is null").select("host").distinct()
    tokens = F.flatten(F.transform("outside", lambda block: F.split(block, " ")))
    streams = pages.join(open_hosts, "host", "left_semi").select("host", "row", F.col("text").isNull().alias("open"), tokens.alias("tokens"))
    streams = streams.withColumn("stream", F.xxhash64("tokens"))
    starts = streams.select("host", "row", "stream", "open", "tokens", F.posexplode("tokens").alias("at", "_token")).where(F.col("at") + run_tokens <= F.size("tokens"))
    first_tokens = F.xxhash64(*(F.get("tokens", F.col("at") + k) for k in range(run_tokens)))
    suffixes = starts.select("host", "row", "stream", "open", "at", first_tokens.alias("start"))
    shared = suffixes.groupBy("host", "start").agg(F.min("stream").alias("lo"), F.max("stream").alias("hi")).where("lo <> hi")
    covered = suffixes.where("open").join(shared.select("host", "start"), ["host", "start"]).groupBy("row").agg(F.collect_set("at").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                gone, at, lines = {s + k for s in runs or () for k in range(run_tokens)}, 0, []
                for words in (block.split(" ") for block in blocks):
                    lines.append(" ".join(w for k, w in enumerate(words, at) if k not in gone))
                    at += len(words)
                texts.append("\n".join(filter(None, lines)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "unrepeated"])

    open_pages = pages.where("text is null").dropDuplicates(["row"]).join(covered, "row", "left")
    return open_pages.select("row", "outside", "runs").mapInArrow(cut, "row long, unrepeated string")


def main_text(pages: DataFrame, run_tokens: int = RUN_TOKENS) -> DataFrame:
    """page_id, url, text and n_chars for each row of pages(page_id, url, html).

    Blocks are joined by a newline, with single spaces inside. Text that an article shares
    with other pages stays. A null or empty html gives an empty text; a null url counts as a
    host of its own. Repeated rows repeat each other. Extra columns are ignored.
    """
    parsed = staged(_blocks(pages), "page-blocks")
    rest = parsed.where("text is null").join(_unrepeated(parsed, run_tokens), "row", "left")
    texts = parsed.where("text is not null").select("page_id", "url", "text")
    texts = texts.unionByName(rest.select("page_id", "url", F.coalesce("unrepeated", F.lit("")).alias("text")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by wrappers inferred for each host.

The pages of a host come from few templates. A page is read as a stream of text blocks,
each named by the elements around it. Streams of one host are aligned into a wrapper, a
regular expression without alternatives: blocks found in all pages stay, runs that repeat
become repeated groups, and what only some pages have becomes optional. Every page is then
matched with the wrapper of its host, which gives each of its texts a place there. A place
whose text stays the same over the pages belongs to the template, one whose text varies is
a slot. The elements around a slot tell whether it holds main text or, say, a menu.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from heapq import nlargest
from html import unescape
from itertools import accumulate
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.llm.common import broadcast_if_small, materialize, read_table

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = frozenset({"script", "style", "textarea", "noscript", "template", "svg", "iframe"})
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var""".split())
# An open element of these ends where the next of them begins.
SELF_ENDING = frozenset({"p", "li", "dt", "dd", "option", "tr", "td", "th"})

MAIN = re.compile(r"(^|/)(article|main)\b")
MARGIN = re.compile(
    r"(^|/)(head|title|nav|footer|aside|form|menu|dialog|button|select)\b"
    r"|[.](?:[^/]*[^a-z/])?(ads?|advert\w*|banner|sponsor\w*|menu|nav\w*|sidebar|side|notice|cookies?|consent|comments?"
    r"|replies|promo\w*|footer|related|share|social|newsletter|subscribe|popup|modal|breadcrumbs?)(?![a-z])")
# Outside an article; the header of an entry or a post holds its headline.
PAGE_HEADER = re.compile(r"(^|/)header(?![^/]*(entry|post|article|story))\b"
                         r"|[.](?:[^/]*[^a-z/])?(?<!entry.)(?<!post.)(?<!article.)(?<!story.)header(?![a-z])")
HEADING = re.compile(r"(^|/)h[1-6]\b[^/]*$")

# Text is part of the template if so many different pages, and this share of those with its place, have it.
TEMPLATE_PAGES, TEMPLATE_SHARE = 8, 0.5
STREAMS = 200               # aligned by one task at a time


def read_blocks(html: str) -> list[tuple[str, str, int]]:
    """(path, text, characters in links) of every block with text, in page order."""
    blocks: list[tuple[str, str, int]] = []
    open_: list[tuple[str, str]] = []
    parts: list[str] = []
    links = link_chars = 0

    def end_block() -> None:
        nonlocal link_chars
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(("/".join(label for _, label in open_), text, min(link_chars, len(text))))
        parts.clear()
        link_chars = 0

    at = 0
    while True:
        tag = TAG.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            parts.append(text)
            link_chars += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name in VOID:
            parts.append(" ")
        elif name in INLINE:
            if name == "a":
                links = 0 if closing else 1
        elif closing:
            end_block()
            links = 0
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    break
        else:
            end_block()
            if open_ and open_[-1][0] == "p" or name in SELF_ENDING and open_ and open_[-1][0] == name:
                open_.pop()
            names = " ".join(next(filter(None, m), "") for m in NAME.findall(attributes)).lower()
            label = re.sub(r"\d+", "0", re.sub(r"[\s/.]+", ".", names))
            open_.append((name, f"{name}.{label}" if label else name))
    end_block()
    return blocks


Wrapper = tuple[tuple[tuple[str, ...], str], ...]  # groups of slots, each once "", "+", "?" or "*"


def fold(paths: Iterable[str], longest: int = 4) -> Wrapper:
    """Turn a page's stream into groups, repeated ones into a single group with a plus."""
    items, at, out = list(paths), 0, []
    while at < len(items):
        for width in range(1, longest + 1):
            group, end = items[at:at + width], at + width
            while items[end:end + width] == group:
                end += width
            if end > at + width:
                out.append((tuple(group), "+"))
                at = end
                break
        else:
            out.append(((items[at],), ""))
            at += 1
    return tuple(out)


def align(wrapper: Wrapper, page: Wrapper) -> Wrapper:
    """The wrapper generalised so that it also matches ``page``."""
    keys = [g for g, _ in wrapper], [g for g, _ in page]
    out: list[tuple[tuple[str, ...], str]] = []
    for kind, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            for (group, one), (_, two) in zip(wrapper[a:b], page[c:d]):
                optional, repeated = {one, two} & {"?", "*"}, {one, two} & {"+", "*"}
                out.append((group, "*" if optional and repeated else "?" if optional else "+" if repeated else ""))
        else:
            out += [(g, "*" if mark in ("+", "*") else "?") for g, mark in (*wrapper[a:b], *page[c:d])]
    return tuple(out)


def slot_numbers(page: Wrapper, paths: list[str]) -> list[int]:
    """For each of the ``paths`` that were folded into ``page``, the number of its slot there."""
    at, first, out = 0, 0, []
    for group, mark in page:
        width = len(group)
        while True:
            out += range(first, first + width)
            at += width
            if not mark or tuple(paths[at:at + width]) != group:
                break
        first += width
    return out


def match(wrapper: Wrapper, page: Wrapper) -> list[int]:
    """For each slot of ``page``, the number of its place in the wrapper.

    A slot that the alignment leaves over takes the first place with the same path.
    """
    starts = [0, *accumulate(len(group) for group, _ in wrapper)]
    first: dict[str, int] = {}
    for place, path in enumerate(path for group, _ in wrapper for path in group):
        first.setdefault(path, place)
    out = [[first[path] for path in group] for group, _ in page]
    keys = [g for g, _ in wrapper], [g for g, _ in page]
    for a, b, size in SequenceMatcher(None, *keys, autojunk=False).get_matching_blocks():
        for i in range(size):
            out[b + i] = list(range(starts[a + i], starts[a + i + 1]))
    return [place for group in out for place in group]


def dump(wrapper: Wrapper) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def load(text: str) -> Wrapper:
    return tuple((tuple(group), mark) for group, mark in json.loads(text))


def as_text(wrapper: Wrapper) -> str:
    return " ".join(f"({' '.join(group)}){mark}" for group, mark in wrapper)


def unname_containers(blocks: list[tuple[str, str, int]]) -> list[tuple[str, str, int]]:
    """``blocks`` without the classes of elements that hold the article or the whole page.

    Classes such as has-sidebar tell what else is in there, not what the text is. These
    elements are the body, all around the outermost article or main, and all that the
    texts of the page have in common.
    """
    paths = [path.split("/") for path, _, _ in blocks]
    shown = [path[:-1] for path in paths if not any(label.split(".")[0] == "head" for label in path)]
    common = len(commonprefix(shown)) if len(shown) > 1 else 0
    out = []
    for path, (_, text, links) in zip(paths, blocks):
        names = [label.split(".")[0] for label in path]
        around = next((i for i, name in enumerate(names) if name in ("article", "main")), 0)
        if common and path[:common] == shown[0][:common]:
            around = max(around, common)
        out.append(("/".join(name if i < around or name == "body" else label
                             for i, (name, label) in enumerate(zip(names, path))), text, links))
    return out


def body_hash(blocks: list[tuple[str, str, int]]) -> int:
    """Names a page by its three longest texts, so copies of an article count as one page."""
    longest = "\n".join(nlargest(3, (text for _, text, _ in blocks), key=len))
    return int.from_bytes(blake2b(longest.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


BLOCKS = "array<struct<path:string,text:string,links:int,slot:int>>"


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("links", pa.int32()), ("slot", pa.int32())]))
    for batch in batches:
        bodies, streams, pages = [], [], []
        for html in batch["html"]:
            blocks = unname_containers(read_blocks(html.as_py() or ""))
            paths = [path for path, _, _ in blocks]
            stream = fold(paths)
            bodies.append(body_hash(blocks))
            streams.append(dump(stream))
            pages.append([{"path": p, "text": t, "links": n, "slot": slot}
                          for (p, t, n), slot in zip(blocks, slot_numbers(stream, paths))])
        yield (batch.drop_columns("html").append_column("body", pa.array(bodies, pa.int64()))
               .append_column("stream", pa.array(streams, pa.string())).append_column("blocks", pa.array(pages, kind)))


def _align_part(part: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from some streams or wrappers of a host, the most frequent first."""
    ordered = part.sort_values(["pages", "wrapper"], ascending=[False, True]).wrapper
    wrapper = load(ordered.iloc[0])
    for other in ordered.iloc[1:]:
        wrapper = align(wrapper, load(other))
    return pd.DataFrame({"host": [part.host.iloc[0]], "part": [part.part.iloc[0]], "wrapper": [dump(wrapper)],
                         "pages": [part.pages.sum()]})


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """``(host, wrapper)`` from the distinct ``streams(host, stream, pages)``.

    Tasks align parts of a host's streams, then the wrappers of these parts, until one is left.
    """
    parts = streams.groupBy("host").agg(F.ceil(F.count("*") / STREAMS).alias("parts"))
    most = parts.agg(F.max("parts")).first()[0] or 0
    part = F.pmod(F.xxhash64("stream"), F.col("parts"))
    wrappers = (streams.join(F.broadcast(parts) if most == 1 else parts, "host")
                .select("host", part.alias("part"), F.col("stream").alias("wrapper"), "pages"))
    while True:
        wrappers = materialize(wrappers.groupBy("host", "part").applyInPandas(
            _align_part, "host string, part long, wrapper string, pages long"), "host-wrappers")
        if most <= 1:
            return wrappers.select("host", "wrapper")
        most = -(-most // STREAMS)
        wrappers = wrappers.withColumn("part", F.floor(F.col("part") / STREAMS))


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [match(load(w.as_py()), load(s.as_py())) for w, s in zip(batch["wrapper"], batch["stream"])]
        yield batch.drop_columns("wrapper").append_column("places", pa.array(places, pa.list_(pa.int32())))


def judge_places(texts: DataFrame) -> DataFrame:
    """``(host, marked, content)`` from ``texts(host, place, path, text, links)``.

    ``content`` has the places of main text, ``marked`` those of them in an article or main
    element. Outside of these, places that mostly hold links are no main text.
    """
    places = texts.groupBy("host", "place").agg(
        F.min("path").alias("path"), F.sum(F.length("text")).alias("chars"), F.sum("links").alias("links"))
    inside = F.col("path").rlike(MAIN.pattern)
    beside = F.col("path").rlike(PAGE_HEADER.pattern) | (2 * F.col("links") > F.col("chars"))
    main = ~F.col("path").rlike(MARGIN.pattern) & (inside | ~beside)
    return places.groupBy("host").agg(F.collect_set(F.when(main & inside, F.col("place"))).alias("marked"),
                                      F.collect_set(F.when(main, F.col("place"))).alias("content"))


def template_texts(texts: DataFrame) -> DataFrame:
    """``(host, template)`` from ``texts(host, body, place, path, text)``: hashes of texts that stay in a place.

    At least half the pages with that place have such a text, so a place has few of them.
    It counts by its path from then on: a page that lacks a block may have it one place off.
    """
    seen = texts.select("host", "body", "place", _named(F.col("path"), F.col("text")).alias("held")).distinct()
    pages = seen.select("host", "place", "body").distinct().groupBy("host", "place").agg(F.count("*").alias("pages"))
    same = seen.groupBy("host", "place", "held").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    return (same.join(pages, ["host", "place"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_set("held").alias("template")))


def _named(path: Column, text: Column) -> Column:
    return F.xxhash64(path, text)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of ``pages(page_id, url, html)``.

    Blocks are joined by a line break. A page without html or main text has an empty
    text. Pages whose url is null or names no host form a group of their own. A heading
    that all pages share stays where main text follows it.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    parsed = materialize(pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        _parse_batches, f"page_id long, url string, host string, body long, stream string, blocks {BLOCKS}"), "page-blocks")
    streams = materialize(parsed.where("size(blocks) > 0").groupBy("host", "stream").agg(F.count("*").alias("pages")),
                          "page-streams")
    wrappers = infer_wrappers(streams)
    chars = F.sum(F.length("wrapper")) / 50
    places = materialize(streams.select("host", "stream").join(broadcast_if_small(wrappers, chars), "host").mapInArrow(
        _match_batches, "host string, stream string, places array<int>"), "stream-places")
    placed = parsed.join(broadcast_if_small(places, F.sum(F.length("stream")) / 50), ["host", "stream"], "left")

    texts = (placed.select("host", "body", "places", F.explode("blocks").alias("b"))
             .select("host", "body", F.get("places", F.col("b.slot")).alias("place"), "b.path", "b.text", "b.links"))
    judged = materialize(judge_places(texts).join(template_texts(texts), "host", "left")
                         .withColumn("template", F.coalesce("template", F.array().cast("array<long>"))), "host-places")

    # Pages of a host may differ in template, so each page tells whether it marks its article.
    slots = F.when(F.arrays_overlap("marked", "places"), F.col("marked")).otherwise(F.col("content"))

    def use(block: Column) -> Column:
        place = F.get("places", block["slot"])
        fixed = F.array_contains("template", _named(block["path"], block["text"]))
        return (F.when(~F.array_contains("_slots", place), "-").when(~fixed, "+")
                .when(block["path"].rlike(HEADING.pattern), "h").otherwise("-"))

    uses = F.regexp_replace(F.array_join(F.transform("blocks", use), ""), r"h(?=h*+\+)", "+")
    content = F.filter(F.arrays_zip(F.col("blocks.text").alias("text"), F.split("_uses", "").alias("use")),
                       lambda z: z["use"] == "+")
    text = F.coalesce(F.array_join(F.transform(content, lambda z: z["text"]), "\n"), F.lit(""))
    size = F.sum(F.size("content") + F.size("template"))
    return (placed.join(broadcast_if_small(judged, size), "host", "left").withColumn("_slots", slots)
            .withColumn("_uses", uses).select("page_id", "url", text.alias("text")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))

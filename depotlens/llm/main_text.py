"""Main text of web pages, by differencing pages with close addresses.

Pages of one host share their frame: menus, notices, footers.  Pages are put in
order of host and URL path, copies counting once, and each is paired with the
neighbour whose path has more in common with its own.  The longest common subsequence of the text
lines outside the two articles is what the pair shares, and is deleted.  What
markup declares as something else than the article goes too; lines inside an
``article`` or ``main`` element stay, shared or not.
"""

from __future__ import annotations

import html as markup
import os.path
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import partitions, read, sorted_groups, staged

ARTICLE, OTHER, FRAME = 0, 1, 2
#: Bits kept at once when two pages are aligned (32 MB).
STEP_BITS = 2**28

#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "select"}
#: Elements that are not part of an article, wherever they stand; a header may open an article.
FRAMES = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
#: Words in class names and ids that mark menus, adverts, notices, comments and the like.
WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
         "notice", "notices", "popup", "promo", "promotion", "related", "replies", "respond", "share", "sharing",
         "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead",
          "tr", "ul"}
#: Elements that have no content and no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CELLS, _NOT_IN_LIST = {"td", "th"}, BLOCKS - {"address", "div", "p"} | {"td", "th"}
_ROWS = _CELLS | {"tr", "caption", "colgroup"}
_ROW_GROUPS = _ROWS | {"thead", "tbody", "tfoot"}
#: What a new element ends, as end tags may be left out, and the elements that it doesn't reach out of.
ENDS = ({"li": ({"li"}, _NOT_IN_LIST)} | dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _NOT_IN_LIST))
        | dict.fromkeys(("td", "th"), (_CELLS, {"table"})) | {"tr": (_ROWS, {"table"})}
        | dict.fromkeys(("thead", "tbody", "tfoot"), (_ROW_GROUPS, {"table"})) | {"option": ({"option"}, BLOCKS)})
#: Each new block ends a paragraph, so only inline elements can stand open in one.
_PARAGRAPH = ({"p"}, BLOCKS | {"td", "th", "button"})

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?)*+)(?:>|(\Z))|<[!?][^>]*+(?:>|(\Z))""", re.S)
#: From the first tag that the page never closes on, a tag ends before the next one starts.
_SHORT_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>|<[!?][^<>]*+>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _declared_frame(name: str, attributes: str, in_article: bool) -> bool:
    if name in FRAMES or name == "header" and not in_article:
        return True
    if name in ("article", "main") or not attributes:
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        # what is hidden until found is text that a reader can open
        if (key == "hidden" and value != "until-found" or key == "aria-hidden" and value == "true"
                or key == "role" and value in ROLES
                or key in ("class", "id") and not WORDS.isdisjoint(re.split(r"[^a-z]+", value))):
            return True
    return False


def _first_ended(places: dict[str, list[int]], ended: set[str], limits: set[str]) -> int | None:
    """Place of the outermost open element in ``ended`` that stands in no open element of ``limits`` further in."""
    found = [own for name in ended if (own := places.get(name))]
    if not found:
        return None
    limit = max((own[-1] for name in limits - ended if (own := places.get(name))), default=-1)
    first = None
    for own in found:
        for place in reversed(own):
            if place < limit:
                break
            first = place if first is None else min(first, place)
    return first


def text_lines(page: str | None) -> list[tuple[str, int]]:
    """The text of each block of a page, and whether it belongs to the article, its frame or neither."""
    page = page or ""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []  # open elements, and the region around each
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack elements of a name are
    region, at, pattern = OTHER, 0, _TAG

    def close_block() -> None:
        text = " ".join(markup.unescape("".join(parts)).split())
        if text:
            lines.append((text, region))
        parts.clear()

    def close_from(first: int | None) -> None:
        nonlocal region
        if first is not None:
            if stack[first][1] != region:
                close_block()
            region = stack[first][1]
            for name, _ in stack[first:]:
                places[name].pop()
            del stack[first:]

    while found := pattern.search(page, at):
        if pattern is _TAG and (found[4] is not None or found[5] is not None):
            pattern = _SHORT_TAG
            continue
        parts.append(page[at:found.start()])
        at = found.end()
        end, name = found[1], (found[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close_block()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if end:
            close_from(places[name][-1] if places[name] else None)
        elif name in RAW:
            if name == "svg" and found[3].endswith("/"):
                continue
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in ("html", "head", "body"):
            if name in ENDS:
                close_from(_first_ended(places, *ENDS[name]))
            if name in ENDS or name in BLOCKS:
                close_from(_first_ended(places, *_PARAGRAPH))
            if name in VOID or found[3].endswith("/") and name not in BLOCKS:
                continue
            inside = region
            if region != FRAME and _declared_frame(name, found[3], region == ARTICLE):
                inside = FRAME
            elif region == OTHER and name in ("article", "main"):
                inside = ARTICLE
            if inside != region:
                close_block()
            places[name].append(len(stack))
            stack.append((name, region))
            region = inside
    parts.append(page[at:])
    close_block()
    return lines


def _steps(a: list[int], b: list[int]) -> Iterator[int]:
    """After each line of ``a``, a bit for each line of ``b``: 0 where a longest common subsequence so far gets longer."""
    places: dict[int, int] = defaultdict(int)
    for j, line in enumerate(b):
        places[line] |= 1 << j
    row = every = (1 << len(b)) - 1
    for line in a:
        met = row & places[line]
        row = (row + met | row - met) & every
        yield row


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of a longest common subsequence of ``a`` and the first 0, 1, 2... lines of ``b``."""
    last = deque(_steps(a, b), maxlen=1)[0].to_bytes(-(-len(b) // 8), "little")
    same = np.unpackbits(np.frombuffer(last, np.uint8), count=len(b), bitorder="little")
    return np.concatenate([[0], np.cumsum(same == 0)])


def _aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    if len(a) > 1 and len(a) * len(b) > STEP_BITS:
        half = len(a) // 2
        cut = int(np.argmax(_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]))
        return _aligned(a[:half], b[:cut]) + [(half + i, cut + j) for i, j in _aligned(a[half:], b[cut:])]
    rows = [row.to_bytes(-(-len(b) // 8), "little") for row in _steps(a, b)]
    i, j, found = len(a) - 1, len(b) - 1, []
    while i >= 0 and j >= 0:
        byte, bit = j >> 3, 1 << (j & 7)
        if rows[i][byte] & bit:
            j -= 1
        elif i and not rows[i - 1][byte] & bit:
            i -= 1
        else:
            found.append((i, j))
            i, j = i - 1, j - 1
    return found[::-1]


def common_lines(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions in ``a`` and in ``b`` of a longest common subsequence.

    A line of ``a`` is compared with all lines of ``b`` at once, as bits of one
    number.  Long pages are halved where the two halves have most in common.
    """
    both = set(a) & set(b)
    own_a, own_b = ([i for i, line in enumerate(lines) if line in both] for lines in (a, b))
    pairs = _aligned([a[i] for i in own_a], [b[j] for j in own_b])
    return [own_a[i] for i, _ in pairs], [own_b[j] for _, j in pairs]


def _address(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return parts.hostname or "", parts.path
    except ValueError:
        return "", url or ""


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages without their declared frames.

    ``content`` is equal for pages of one host with equal lines.  ``lines`` has
    a hash for each line outside the article, and null for the others.
    """
    for batch in batches:
        rows = []
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html")):
            host, path = _address(url)
            kept = [(text, region) for text, region in text_lines(page.as_py()) if region != FRAME]
            text = "\n".join(text for text, _ in kept)
            regions = bytes(region for _, region in kept)
            content = xxhash.xxh3_128_digest(b"\0".join([host.encode("utf-8", "replace"), regions, text.encode()]))
            rows.append((content, host, path, text, [xxhash.xxh3_64_intdigest(text) - 2**63 if region == OTHER else None
                                                     for text, region in kept]))
        content, host, path, text, lines = [*zip(*rows)] or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(content, pa.binary()), pa.array(host, pa.string()),
             pa.array(path, pa.string()), pa.array(text, pa.string()), pa.array(lines, pa.list_(pa.int64()))],
            ["page_id", "url", "content", "host", "path", "text", "lines"])


_PARSED = "page_id long, url string, content binary, host string, path string, text string, lines array<long>"


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two neighbours of one host: what either shares with the other, and how much of their paths agrees."""
    rows: list[tuple[bytes, int, list[int]]] = []
    for group in sorted_groups(batches, "pair"):
        if group.num_rows == 2:
            a, b = group.to_pylist()
            if a["host"] == b["host"]:
                close = len(os.path.commonprefix([a["path"], b["path"]]))
                places = [[i for i, line in enumerate(page["lines"]) if line is not None] for page in (a, b)]
                shared = common_lines(*[[page["lines"][i] for i in own] for page, own in zip((a, b), places)])
                rows += [(page["content"], close, [own[i] for i in found])
                         for page, own, found in zip((a, b), places, shared)]
    columns = [*zip(*rows)] or [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                                      pa.array(columns[2], pa.list_(pa.int32()))], ["content", "close", "shared"])


def shared_lines(parsed: DataFrame) -> DataFrame:
    """``content`` and the numbers of the lines outside the article that the nearest other content has too.

    Copies of a page share all lines, which says nothing about its frame, so
    each content of a host is compared once, whatever its number of pages.
    """
    spark = parsed.sparkSession
    outside = (parsed.where("host <> ''").where(F.exists("lines", lambda line: line.isNotNull())).groupBy("content")
               .agg(F.min(F.struct("host", "path", "lines")).alias("first")).select("content", "first.*"))
    ordered = staged(outside.repartitionByRange(partitions(spark), "host", "path", "content")
                     .sortWithinPartitions("host", "path", "content")
                     .withColumn("place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33)
    counts = {r.part: r.n for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    firsts = np.cumsum([0, *(counts.get(p, 0) for p in range(max(counts, default=-1) + 1))]).tolist()
    # places count from 0 in each part; one number per part makes them count through
    rank = F.element_at(F.lit(firsts[:-1] or [0]), part.cast("int") + 1) + F.col("place") % 2**33
    pairs = (ordered.select("content", "host", "path", "lines", rank.alias("rank"))
             .withColumn("pair", F.explode(F.array("rank", F.col("rank") + 1)))
             .repartition(partitions(spark), "pair").sortWithinPartitions("pair", "rank"))
    return (pairs.mapInArrow(_differences, "content binary, close long, shared array<int>").groupBy("content")
            .agg(F.max(F.struct("close", "shared")).alias("nearest")).select("content", "nearest.shared")
            .where(F.size("shared") > 0))


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, shared in enumerate(batch.column("shared").to_pylist()):
            if shared:
                gone = set(shared)
                texts[i] = "\n".join(line for n, line in enumerate(texts[i].split("\n")) if n not in gone)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                          pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: its blocks in order, joined by line ends.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Character references are
    decoded and white space in a block becomes one space.  Returns ``page_id``,
    ``url``, ``text`` and ``n_chars``.  Null or empty html has an empty text; a
    page without a host is not compared with others, nor is one whose host has
    only copies of it.  Rows that repeat a page_id give a result row each.
    """
    parsed = pages.select("page_id", "url", "html").mapInArrow(_parsed, _PARSED)
    # only shared lines outside articles and declared frames matter, so this table is small where markup is good
    shared = staged(shared_lines(parsed), "shared")
    return parsed.select("page_id", "url", "text", "content").join(shared, "content", "left").select(
        "page_id", "url", "text", "shared").mapInArrow(_main_text, "page_id long, url string, text string, n_chars long")


def run_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all pages."""
    return main_texts(read(spark, folder, "pages"))

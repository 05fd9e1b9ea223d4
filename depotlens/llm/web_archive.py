"""Write pages as WARC archives, read them back, and merge their indexes.

Each archive is one capture run.  Its index is sorted by URL key and time, and
the runs are merged into one ordered capture history: Spark deals the entries
out by key range, and in each range a loser tree merges the runs.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import partitions, read, staged, work_path

#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 1000
#: Payload bytes that an archive holds at most, unless a single page is longer.
ARCHIVE_BYTES = 2**28
#: Pages are archived with others of their size: up to 64 KB, 512 KB, 4 MB, 32 MB, and longer ones.
SIZES = [2**16, 2**19, 2**22, 2**25]
#: Index entries that one task merges, on average.
RANGE_ENTRIES = 200_000
_ID = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, run string")


def _revisits(payloads: DataFrame) -> DataFrame:
    """``page``, ``digest`` and ``refers_to`` of the pages whose payload a page with a larger id repeats."""
    last = staged(payloads.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1 AND refers_to IS NOT NULL"), "repeated")
    return staged(payloads.join(last, "digest").where("NOT page <=> refers_to").select("page", "digest", "refers_to")
                  .distinct(), "revisits")


def _record(captured_at: Column) -> Column:
    """A page's WARC record, without the two line ends after it."""
    def line(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(name + ": "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n"))

    def record_id(page: str) -> list[Column | str]:
        return ["<" + _ID, F.coalesce(F.col(page).cast("string"), F.lit("")), ":", F.col("digest"), ">"]

    payload = F.coalesce("html", F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length(payload).cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", *record_id("page_id")), line("WARC-Date", captured_at),
        F.when(url != "", line("WARC-Target-URI", url)).otherwise(""),
        line("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", *record_id("refers_to")),
                                 line("WARC-Profile", _REVISIT))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Write a WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives in ``path``.

    Of pages with equal payloads of at least :data:`LEAST_SHARED` bytes, that
    with the largest page_id holds the payload and the others refer to it.
    Null html is an empty payload, a null url leaves the address out, and
    ``captured_at`` is text in ISO format.  Repeated rows give a record each.
    A record's id is made of page_id and payload digest, so a page_id may be
    null or stand for several payloads.
    """
    length = F.coalesce(F.octet_length("html"), F.lit(0))
    size = sum(((length > limit).cast("int") for limit in SIZES), F.lit(0))
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                         (length >= LEAST_SHARED).alias("long"), size.alias("size"))
    payloads = staged(pages.where("long").select(F.col("page_id").alias("page"), "digest", "size"), "payloads")
    revisits = _revisits(payloads.select("page", "digest"))
    found = pages.join(revisits.withColumnRenamed("digest", "repeated"), F.col("long") & (
        F.col("digest") == F.col("repeated")) & F.col("page_id").eqNullSafe(F.col("page")), "left")
    sizes = {0} | {r.size for r in payloads.select("size").distinct().collect()}
    for n in sorted(sizes):
        records = ARCHIVE_BYTES // SIZES[n] if n < len(SIZES) else 1
        (found.where(F.col("size") == n).select(_record(captured_at).alias("value"))
         .write.mode("append" if n else "error").option("lineSep", "\r\n\r\n").option("compression", "gzip")
         .option("maxRecordsPerFile", records).text(path))


def url_key(url: str) -> str:
    """Sortable form of an address: host parts from the last to the first, then path and query."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an unpacked archive, one at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record before byte {archive.tell()}")
        headers = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").rstrip("\r\n").partition(": ")
            headers[name] = value
        block = archive.read(int(headers["Content-Length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"incomplete record {headers['WARC-Record-ID']}")
        yield headers, block


def _page(name: str) -> int | None:
    page = name.strip("<>").removeprefix(_ID).partition(":")[0]
    return int(page) if page else None


def _entry(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    return (url_key(headers.get("WARC-Target-URI", "")), headers["WARC-Date"], _page(headers["WARC-Record-ID"]), length,
            digest, headers["WARC-Type"], _page(headers["WARC-Refers-To"]) if revisit else None)


def _order(entry: Sequence) -> tuple:
    """Sort key of an index entry: address, time and page, null ids first."""
    address, time, page = entry[:3]
    return address, time, page is not None, page or 0


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_SCHEMA = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in _ENTRY.split(", ")])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted index entries of each archive, which is unpacked record by record."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                rows = sorted((_entry(*record) for record in read_records(archive)), key=_order)
            yield _batch([(*row, path) for row in rows], _SCHEMA)


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: log2(number of runs) comparisons per row."""
    k = len(runs)
    if not k:
        return
    place, ends = [0] * k, [len(r) for r in runs]

    def head(run: int) -> tuple:
        return (0, runs[run][place[run]], run) if place[run] < ends[run] else (1, (), run)

    # the inner node n has children 2n and 2n + 1, run i is the leaf k + i; each inner node keeps the loser
    losers, winner = [None] * k, [None] * k + [head(i) for i in range(k)]
    for node in range(k - 1, 0, -1):
        winner[node], losers[node] = sorted((winner[2 * node], winner[2 * node + 1]))
    best = winner[1] if k > 1 else winner[k]
    while not best[0]:
        yield best[1]
        run = best[2]
        place[run] += 1
        best, node = head(run), (k + run) // 2
        while node:
            if losers[node] < best:
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of one key range, which come run by run and sorted in each: merge the runs."""
    runs: dict[str, list[tuple]] = {}
    n = 0
    for batch in batches:
        for entry in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(entry[-1], []).append((_order(entry), n, entry))  # n settles ties
            n += 1
    merged = merge_runs([*runs.values()])
    while rows := [entry for _, _, entry in itertools.islice(merged, 10_000)]:
        yield _batch(rows, _SCHEMA)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives in ``path``, ordered by URL key, time and page.

    Payload digests are checked.  Returns ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` (response or revisit), ``refers_to``,
    ``url_key``, ``captured_at`` and the archive's path, ``run``.  There are
    more key ranges the more entries there are, so each fits in one task.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    entries = staged(files.mapInArrow(_index, _ENTRY), "index")
    order = ["url_key", "captured_at", "page_id"]
    ranges = entries.repartitionByRange(max(partitions(spark), entries.count() // RANGE_ENTRIES), *order, "run")
    return ranges.sortWithinPartitions("run", *order).mapInArrow(_merge, _ENTRY).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "run")


def run_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under one capture date, and return the capture history read from the archives."""
    path = work_path(spark, "archives")
    write_archives(read(spark, folder, "pages"), path, F.lit("2024-01-01T00:00:00Z"))
    return capture_history(spark, path)

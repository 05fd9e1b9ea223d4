"""Remove passages that an earlier document holds already, byte for byte.

Every string of 50 bytes that also starts in a document with a smaller id is a
repeat, and all bytes that repeats cover go.  Documents are compared through
anchors: of the 24-byte pieces of a string, the one with the smallest hash.
Equal strings have equal anchors wherever they stand.

1. Anchors that lie in one document only can't belong to a repeat.  The others
   are found by gathering the anchors' hashes, without text.
2. The text around the others is dealt out by anchor.  Each share holds a
   family of suffix arrays whose sizes double, like the digits of a binary
   number.  Documents come in batches in the order of their ids.  A batch gets
   its own suffix array, which is scanned against those of the earlier batches
   for matches of full length; then it joins the family, and arrays of equal
   size are merged.
3. Each document's repeats are put together, and its text is cut.

A task holds one share at a time.  The number of shares follows from the size
of all texts, so that a share stays small however few the tasks are.

Anchors in a large part of all documents, such as those of a licence, would put
the text of all those documents in one share.  They are known from a sample,
and each string around them is dealt out by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import partitions, read, sorted_groups, staged

LENGTH, PIECE = 50, 24
#: Documents that frequent anchors are learned from, at most.
SAMPLE = 4000
#: An anchor is frequent when it would fill about a share alone: in this many documents of the sample, over the number of shares.
FREQUENT = 40 * SAMPLE
#: Bytes of the documents' text for each share, about.
SHARE = 4_000_000
#: Stretches that a task remembers, at most, so as not to send them again.
REMEMBERED = 300_000
#: Stretches that are packed together, about.
PACKED = 200_000
#: Bytes of text whose anchors are dealt out together, except that a text is never split.
CHUNK = 4_000_000
#: Strings around one anchor that are sent together.
LONGEST = 8192
#: Strings hashed together.
BLOCK = 32 * LONGEST
#: Strings in a batch, except that a document is never split.
BATCH = 100_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (b >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + b * _ODD
    return x ^ (x >> np.uint64(32))


def _pieces(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pieces and, of all strings, the smallest hash of a piece in them, by where they start."""
    each = (text.astype(np.uint64) + _ODD) * np.uint64(0xBF58476D1CE4E5B9)
    for width in (1, 2, 4):
        each = _mix(each[:-width], each[width:])
    eight, sixteen = each, _mix(each[:-8], each[8:])
    hashes = _mix(sixteen[:-8], eight[16:])
    least, width, strings = hashes, 1, LENGTH - PIECE + 1
    while 2 * width <= strings:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = strings - width
    return hashes, np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _blocks(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """All strings of the texts, about :data:`BLOCK` at a time: numbers of the texts, places in them, text from there."""
    block: tuple[list, list, list] = [], [], []
    size = 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, BLOCK):
            piece = text[at:at + BLOCK + LENGTH - 1]
            for values, value in zip(block, (number, at, piece)):
                values.append(value)
            size += len(piece)
            if size >= BLOCK:
                yield block
                block, size = ([], [], []), 0
    if size:
        yield block


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of strings with the same anchor: number of the text, first start in it, number of starts, anchor."""
    none = np.empty(0, np.int64)
    found = [(none, none, none, none.astype(np.uint64))]
    for numbers, places, pieces in _blocks(texts):
        least = _pieces(np.frombuffer(b"".join(pieces), np.uint8))[1]
        lengths = np.array([len(piece) for piece in pieces])
        starts = lengths - LENGTH + 1
        piece = np.repeat(np.arange(len(pieces)), starts)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
        least = least[place + (np.cumsum(lengths) - lengths)[piece]]
        first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (place[1:] % LONGEST == 0)]))
        piece = piece[first]
        found.append((np.array(numbers)[piece], place[first] + np.array(places)[piece], np.diff(first, append=len(place)), least[first]))
    text, start, count, keys = map(np.concatenate, zip(*found))
    return text, start, count, keys


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in pieces of about :data:`CHUNK` bytes of text, with the texts."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = np.unique(np.r_[0, np.flatnonzero(np.diff(size // CHUNK)) + 1, len(size)])
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            part = batch.slice(a, b - a)
            yield part, [text or b"" for text in part.column("text").to_pylist()]


def _distinct(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, ordered by key and then id."""
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])]) if len(ids) else np.empty(0, bool)
    return ids[new], keys[new]


def _several(keys: np.ndarray) -> np.ndarray:
    """Which of some sorted keys occur more than once."""
    same = keys[1:] == keys[:-1]
    return np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else np.empty(0, bool)


def _number_of_shares(documents: DataFrame, tasks: int) -> int:
    """Enough for shares of about :data:`SHARE` bytes of text, and equally many for each task."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return tasks * max(1, -(-size // (tasks * SHARE)))


def _frequent(documents: DataFrame, shares: int) -> np.ndarray:
    """Anchors that are frequent in a random sample of documents; no more than the sample has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _chunks(batches):
            text, _, _, keys = anchors(texts)
            _, keys = _distinct(text, keys)
            keys, count = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(count)], ["anchor", "n"])

    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).distinct()
    found = documents.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(run, "anchor long, n long")
    often = found.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= max(5, FREQUENT // shares)).select("anchor")
    return np.sort(often.toArrow().column("anchor").to_numpy().view(np.uint64))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted array."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _halves(keys: np.ndarray) -> np.ndarray:
    """The upper halves of anchors.  Within a share they tell anchors apart, but for a few that do no harm."""
    return (keys >> np.uint64(32)).astype(np.uint32)


def _hashes(shares: int, frequent: np.ndarray):
    """The anchors of documents, packed by share; frequent ones are known to be in several documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _chunks(batches):
            text, _, _, keys = anchors(texts)
            rare = ~_among(keys, frequent)
            ids, keys = batch.column("doc_id").to_numpy()[text[rare]], keys[rare]
            yield _dealt((keys % np.uint64(shares)).astype(np.int32), {"ids": ids, "anchors": _halves(keys)})
    return run


def _dealt(to: np.ndarray, columns: dict[str, np.ndarray | list[bytes]]) -> pa.RecordBatch:
    """One row for each share that gets any values, with these packed."""
    order = np.argsort(to, kind="stable")
    shares, first = np.unique(to[order], return_index=True)
    edges = [*first.tolist(), len(to)]
    parts = [order[a:b] for a, b in zip(edges, edges[1:])]

    def packed(values: np.ndarray | list[bytes]) -> pa.Array:
        if isinstance(values, list):
            return pa.array([b"".join([values[i] for i in rows.tolist()]) for rows in parts], pa.binary())
        return pa.array([values[rows].tobytes() for rows in parts], pa.binary())

    return pa.RecordBatch.from_arrays([pa.array(shares.astype(np.int32)), *map(packed, columns.values())], ["share", *columns])


def _unpacked(group: pa.Table, **types: type) -> list[np.ndarray]:
    """The values of a share's packed columns."""
    return [np.frombuffer(b"".join(group.column(name).to_pylist()), dtype) for name, dtype in types.items()]


def _shared(shares: int):
    """Of each share, the anchors that several documents have, packed by the share that gathers a document's anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "share"):
            ids, keys = _distinct(*_unpacked(group, ids=np.int64, anchors=np.uint32))
            common = _several(keys)
            ids, keys = ids[common], keys[common]
            yield _dealt((_mix(ids.view(np.uint64), ids.view(np.uint64)) % np.uint64(shares)).astype(np.int32),
                         {"ids": ids, "anchors": keys})
    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, the anchors that another one has too."""
    for group in sorted_groups(batches, "share"):
        one, key = _unpacked(group, ids=np.int64, anchors=np.uint32)
        order = np.argsort(one, kind="stable")
        one, key = one[order], key[order]
        first = np.flatnonzero(np.diff(one, prepend=one[:1] - 1))
        yield pa.RecordBatch.from_arrays([
            pa.array(one[first]), pa.array([part.tobytes() for part in np.split(key, first[1:])] if len(one) else [], pa.binary())],
            ["doc_id", "anchors"])


_AROUND = "share int, ids binary, versions binary, starts binary, sizes binary, text binary"


def _around(shares: int, frequent: np.ndarray):
    """The strings around anchors that several documents have.

    Stretches that an earlier document in the same task has sent are repeats,
    and are reported as such: without text, with minus their size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}

        def is_repeat(part: bytes, doc: int) -> bool:
            holder = sent.get(part)
            if holder is None or doc < holder:
                if len(sent) >= REMEMBERED:
                    sent.clear()
                sent[part] = doc
            return holder is not None and holder < doc

        for batch, texts in _chunks(batches):
            ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            text, start, count, keys = anchors(texts)
            often = _among(keys, frequent)
            parts = [x or b"" for x in batch.column("anchors").to_pylist()]
            owner = np.repeat(np.arange(len(texts)), [len(x) // 4 for x in parts])
            wanted = np.sort(owner.astype(np.uint64) << np.uint64(32) | np.frombuffer(b"".join(parts), np.uint32))
            own = _among(text.astype(np.uint64) << np.uint64(32) | _halves(keys), wanted)
            chosen = np.flatnonzero(often | own)
            chosen = chosen[np.argsort(ids[text[chosen]], kind="stable")]
            rows: list[list] = []

            def repeat(t: int, at: int, stop: int) -> None:
                if rows and not rows[-1][4] and rows[-1][1] == t and at <= rows[-1][2] - rows[-1][3]:
                    rows[-1][3] = rows[-1][2] - stop
                else:
                    rows.append([t % shares, t, at, at - stop, b""])

            def packed() -> pa.RecordBatch:
                share, t, at, size, parts = zip(*rows)
                t = np.array(t, np.int64)
                return _dealt(np.array(share, np.int32), {
                    "ids": ids[t], "versions": versions[t], "starts": np.array(at, np.int32), "sizes": np.array(size, np.int32),
                    "text": list(parts)})

            for t, s, n, key, split in zip(text[chosen].tolist(), start[chosen].tolist(), count[chosen].tolist(),
                                           keys[chosen].tolist(), often[chosen].tolist()):
                part, doc = texts[t][s:s + n + LENGTH - 1], int(ids[t])
                if is_repeat(part, doc):
                    repeat(t, s, s + len(part))
                elif not split:
                    rows.append([key % shares, t, s, len(part), part])
                else:
                    for at in range(n):
                        string = part[at:at + LENGTH]
                        if n > 1 and is_repeat(string, doc):
                            repeat(t, s + at, s + at + LENGTH)
                        else:
                            rows.append([crc32(string) % shares, t, s + at, LENGTH, string])
                if len(rows) >= PACKED:
                    yield packed()
                    rows.clear()
            if rows:
                yield packed()
    return run


class SuffixFamily:
    """Strings of earlier documents, in sorted arrays of doubling size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def repeats(self, strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which strings an earlier document holds; then they join the family.

        Batches, and the strings in them, come in the order of ids.
        """
        order = np.argsort(strings, kind="stable")
        suffixes, owners = strings[order], ids[order]
        first = np.flatnonzero(np.concatenate([[True], suffixes[1:] != suffixes[:-1]]))
        earliest = owners[first]
        for level, holders in self.levels:
            place = np.minimum(np.searchsorted(level, suffixes[first]), len(level) - 1)
            earliest = np.where(level[place] == suffixes[first], np.minimum(earliest, holders[place]), earliest)
        repeated = np.empty(len(ids), bool)
        repeated[order] = np.repeat(earliest, np.diff(first, append=len(ids))) < owners
        self._add(suffixes[first], earliest)
        return repeated

    def _add(self, suffixes: np.ndarray, holders: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(suffixes):
            level = self.levels.pop()
            suffixes, holders = (np.concatenate(pair) for pair in zip(level, (suffixes, holders)))
            del level  # the sorted copy takes its place
            order = np.argsort(suffixes, kind="stable")  # the larger array's documents are the earlier ones
            suffixes, holders = suffixes[order], holders[order]
            new = np.concatenate([[True], suffixes[1:] != suffixes[:-1]])
            suffixes, holders = suffixes[new], holders[new]
        self.levels.append((suffixes, holders))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each share of strings, those that an earlier document holds already."""
    for group in sorted_groups(batches, "share"):
        ids, versions, start, size = _unpacked(group, ids=np.int64, versions=np.int32, starts=np.int32, sizes=np.int32)
        text, = _unpacked(group, text=np.uint8)

        def repeats(row: np.ndarray, first: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], versions[row], first, stop)],
                                              ["doc_id", "version", "start", "stop"])

        known = np.flatnonzero(size < 0)
        yield repeats(known, start[known], start[known] - size[known])
        offset = np.cumsum(np.maximum(size, 0)) - size
        rows = np.flatnonzero(size > 0)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        family, total = SuffixFamily(), np.cumsum(size[rows] - LENGTH + 1)
        a = 0
        while a < len(rows):
            b = int(np.searchsorted(total, (total[a - 1] if a else 0) + BATCH, "right"))
            b = int(np.searchsorted(ids[rows], ids[rows[min(b, len(rows) - 1)]], "right"))  # up to the end of a document
            here = rows[a:b]
            counts = size[here] - LENGTH + 1
            row = np.repeat(here, counts)
            place = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
            strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[offset[row] + place]
            found = np.flatnonzero(family.repeats(strings.view(f"S{LENGTH}").ravel(), ids[row]))
            row, place = row[found], place[found]
            edge = np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1), [True]]) if len(row) else np.empty(0, bool)
            first, last = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
            yield repeats(row[first], start[row[first]] + place[first], start[row[last]] + place[last] + np.int32(LENGTH))
            a = b


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's repeats into spans, and take them out of its text."""
    for batch, texts in _chunks(batches):
        spans, kept = [], []
        for text, version, repeats in zip(texts, *(batch.column(name).to_pylist() for name in ("version", "repeats"))):
            own: list[dict[str, int]] = []
            for start, stop in sorted((r["start"], r["stop"]) for r in repeats or () if r["version"] == version):
                if own and start <= own[-1]["stop"]:
                    own[-1]["stop"] = max(stop, own[-1]["stop"])
                else:
                    own.append({"start": start, "stop": stop})
            edges = [0, *(place for span in own for place in span.values()), len(text)]
            spans.append(own)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(text) for text in texts], pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"])


def without_shared_passages(documents: DataFrame) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller id.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Strings are compared in UTF-8, within documents, and as they
    stand before anything is cut.  Returns, for each row, ``doc_id``,
    ``n_bytes`` (of the whole text), ``spans`` (the removed runs of bytes, with
    ``start`` and the ``stop`` after the last one) and ``kept`` (the remaining
    bytes; a cut may fall inside a character).

    A null text counts as empty.  Rows with the same id don't remove anything
    from each other.  Rows without an id keep their text and remove nothing
    elsewhere.
    """
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"), F.hash("text").alias("version"))
    named, tasks = rows.where(F.col("doc_id").isNotNull()), partitions(documents.sparkSession)
    shares = _number_of_shares(named, tasks)
    frequent = _frequent(named, shares)

    def dealt(parts: DataFrame) -> DataFrame:
        return parts.repartitionById(tasks, "share").sortWithinPartitions("share")

    hashes = dealt(named.select("doc_id", "text").mapInArrow(
        _hashes(shares, frequent), "share int, ids binary, anchors binary"))
    shared = dealt(hashes.mapInArrow(_shared(shares), "share int, ids binary, anchors binary"))
    shared = staged(shared.mapInArrow(_gathered, "doc_id long, anchors binary"), "shared-anchors")
    around = dealt(named.join(shared, "doc_id", "left").mapInArrow(_around(shares, frequent), _AROUND))
    repeats = around.mapInArrow(_scan, "doc_id long, version int, start int, stop int")
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "stop")).alias("repeats"))
    # both joins are by doc_id alone, so that texts are shuffled once
    cut = named.join(repeats, "doc_id", "left").unionByName(rows.where(F.col("doc_id").isNull()), allowMissingColumns=True)
    return cut.mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")


def run_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to earlier ones, with a digest of what it keeps."""
    cut = without_shared_passages(read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))

"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles.  Documents with equal sets
form one class, and one document stands for each class.  The join then grows
several random trees over these documents.  A tree node picks one of a
document's minwise tokens (sometimes two, so that a pair at the threshold is
expected to stay together on one path), and documents that agree on it go to
the same child.  Nodes that are small enough are compared exhaustively, first
by their minwise tokens, then on the full sets; larger ones branch again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import forest, partitions, read, sorted_groups, staged
from .components import connected_components

#: Minwise tokens kept of each document.
TOKENS = 64
#: A large node with at least this part of its parent's documents is not worth another level.
STUCK = 0.9
#: Full sets compared at once, at most.
TOGETHER = 700
#: Documents whose nodes are small after so many levels need no further trees.
SHALLOW = 2
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _RANDOM.integers(0, 2**63, TOKENS, dtype=np.uint64)


class _WordHashes(dict):
    """Hashes of words, remembered for the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer words than ``width`` has one shingle, the whole sequence; one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(width, len(words))
    rolled = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        rolled = _mixed(rolled + each[i:len(words) - span + 1 + i])
    return np.unique(rolled)


def _tokens(shingles: np.ndarray) -> bytes:
    """The minwise tokens of a set: of each random order, the smallest element."""
    least = [((shingles ^ mask) * factor).min() for mask, factor in zip(_MASKS, _FACTORS)]
    return (np.array(least, np.uint64) >> np.uint64(32)).astype(">u4").tobytes()


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), width, hashes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([_tokens(s) if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "digest", "tokens"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), width, hashes).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.large_binary())],
                                             ["doc", "shingles"])
    return run


def trees_for(recall: float, similarity: float, levels: int) -> int:
    """Trees that find a pair at the threshold with a probability of ``recall``, even at the last level.

    At each level a pair shares a token with a probability of ``similarity``,
    and sometimes has two tokens to share.  From the last level up, this gives
    the chance that some path keeps it together.
    """
    together, second = 1.0, 1 / similarity - 1
    for _ in range(levels):
        parted = 1 - similarity * together
        together = 1 - (1 - second) * parted - second * parted**2
    return max(1, ceil(log(1 - recall) / log(1 - together))) if together < 1 else 1


def _children(similarity: float) -> F.Column:
    """The one or two children of column ``node`` that a document's tokens lead to."""
    def child(label: str) -> F.Column:
        place = F.pmod(F.xxhash64("node", F.lit(label)), F.lit(TOKENS)).cast("int")
        return F.xxhash64("node", F.lit(label), F.substring("tokens", place * 4 + 1, F.lit(4)))

    second = F.pmod(F.xxhash64("node", F.lit("branches")), F.lit(10_000)) < int(10_000 * (1 / similarity - 1))
    return F.explode(F.when(second, F.array(child("first"), child("second"))).otherwise(F.array(child("first"))))


def _alike(similarity: float):
    """Small nodes, sorted: the groups that agree on enough minwise tokens.

    Four standard deviations below the threshold, next to no similar pair is
    missed; the full sets decide later.
    """
    least = similarity - 4 * (similarity * (1 - similarity) / TOKENS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: list[int] = []
        docs: list[int] = []
        for group in sorted_groups(batches, "node"):
            if group.num_rows < 2:
                continue
            ids = group.column("doc").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            tokens = np.frombuffer(b"".join(group.column("tokens").to_pylist()), ">u4").reshape(-1, TOKENS)[order]
            same = np.stack([(tokens == row).sum(axis=1) for row in tokens])
            a, b = np.nonzero(np.triu(same >= least * TOKENS, 1))
            if not len(a):
                continue
            root = forest(len(ids), a, b)
            for r in np.unique(root[a]):
                members = np.unique(ids[root == r])
                if len(members) > 1:
                    groups += [xxhash.xxh3_64_intdigest(members.tobytes()) - 2**63] * len(members)
                    docs += members.tolist()
            if len(docs) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(docs, pa.int64())],
                                                 ["node", "doc"])
                groups, docs = [], []
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(docs, pa.int64())], ["node", "doc"])
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]], np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(uses > 1) - 1  # elements of one set alone can't be shared
    kept = uses[element] > 1
    owner, element = owner[kept], column[element[kept]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total, wide = np.zeros((len(sets), len(sets)), np.int64), 20_000
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, wide):
        low, high = np.searchsorted(element, [start, start + wide])
        part = np.zeros((len(sets), wide), np.float32)
        part[owner[low:high], element[low:high] - start] = 1
        total += (part @ part.T).astype(np.int64)
    return total


def _linked(percent: int, ends: str | None = None):
    """Groups with full sets, sorted: links that lead to all a document's linked ones.

    With ``ends``, only pairs with a row whose column of that name is true count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "node"):
            ids = group.column("doc").to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
            sizes = np.array([len(s) for s in sets])
            if len(ids) < 2:
                continue
            shared = shared_counts(sets)
            similar = np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1)
            if ends:
                end = group.column(ends).to_numpy(zero_copy_only=False).astype(bool)
                similar &= end[:, None] | end
            a, b = np.nonzero(similar)
            if len(a):
                root = forest(len(ids), a, b)
                own = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[root[own]])], ["a", "b"])
    return run


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition(partitions(rows.sparkSession), "node").sortWithinPartitions("node")


def _crowded_links(crowded: DataFrame, sets: DataFrame, percent: int, small: int) -> DataFrame:
    """Links within large nodes that hardly shrink any more, or not enough up to the last level.

    Their documents are nearly all alike.  Each is compared with one pivot of
    its node, which settles those that link with it.  The few others are
    compared with all documents of the node, block by block.
    """
    pivots = crowded.groupBy("node").agg(F.min_by("doc", F.xxhash64("node", "doc")).alias("pivot"))
    pivots = staged(pivots.join(sets, pivots.pivot == sets.doc)
                    .select("node", "pivot", F.col("shingles").alias("pivot_shingles")), "pivots")
    members = crowded.join(sets, "doc")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("shingles"), batch.column("pivot_shingles")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("doc"), batch.column("pivot"), pa.array(near, pa.bool_())],
                ["node", "doc", "pivot", "near"])

    compared = staged(members.join(pivots, "node")
                      .mapInArrow(compare, "node long, doc long, pivot long, near boolean"), "compared")
    links = compared.where("near AND doc <> pivot").select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
    counts = staged(compared.groupBy("node").agg(
        F.ceil(F.count("*") / (small / 2)).alias("all_blocks"),
        F.ceil(F.count_if(~F.col("near")) / (small / 2)).alias("far_blocks")).where("far_blocks > 0"), "counts")
    if counts.isEmpty():
        return links
    rows = compared.join(counts, "node")
    block = F.pmod(F.xxhash64("doc"), F.col("all_blocks"))
    everyone = rows.select("node", "doc", F.lit(False).alias("far"), block.alias("i"),
                           F.explode(F.expr("sequence(0L, far_blocks - 1)")).alias("j"))
    others = rows.where(~F.col("near")).select(
        "node", "doc", F.lit(True).alias("far"), F.explode(F.expr("sequence(0L, all_blocks - 1)")).alias("i"),
        F.pmod(F.xxhash64("doc", F.lit("far")), F.col("far_blocks")).alias("j"))
    pairs = (everyone.unionByName(others).groupBy(F.xxhash64("node", "i", "j").alias("node"), "doc")
             .agg(F.max("far").alias("far")).join(sets, "doc"))
    return links.unionByName(_by_node(pairs).mapInArrow(_linked(percent, "far"), "a long, b long"))


def _grow(tokens: DataFrame, similarity: float, trees: range, small: int,
          levels: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Grow trees over documents, given by their minwise tokens.

    Returns the small nodes and the crowded ones, both as ``node`` and ``doc``,
    and the documents that were in a large node below :data:`SHALLOW` levels.
    """
    active = tokens.select("doc", "tokens", F.explode(F.array(*map(F.lit, trees))).alias("node"),
                           F.lit(None).cast("long").alias("above"))
    leaves, crowded, deep = [], [], tokens.select("doc").limit(0)
    for level in range(1, levels + 1):
        paths = staged(active.select("doc", _children(similarity).alias("node"), "above").distinct(), "paths")
        sizes = paths.groupBy("node").agg(F.count("*").alias("count"), F.max("above").alias("above")).where("count > 1")
        here = staged(paths.select("doc", "node").join(staged(sizes, "sizes"), "node"), "shared-nodes")
        leaves.append(here.where(F.col("count") <= small).select("node", "doc"))
        # branching would only multiply a group of near copies that hardly shrinks
        stuck = F.coalesce(F.col("count") >= STUCK * F.col("above"), F.lit(False)) | F.lit(level == levels)
        crowded.append(here.where((F.col("count") > small) & stuck).select("node", "doc"))
        large = here.where((F.col("count") > small) & ~stuck).select("node", "doc", F.col("count").alias("above"))
        if level == SHALLOW:
            deep = staged(here.where(F.col("count") > small).select("doc").distinct(), "deep")
        if large.isEmpty():
            break
        active = large.join(tokens, "doc")
    return reduce(DataFrame.unionByName, leaves), reduce(DataFrame.unionByName, crowded), deep


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5, recall: float = 0.999,
                    small: int = 2000, levels: int = 10) -> DataFrame:
    """Group documents whose shingle sets are similar.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Two documents link when 100 x intersection >= ``percent`` x union.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to) and ``kept`` (whether that is the document itself).

    Every pair that shares a small node is confirmed on the full sets, so no
    link is wrong.  There are as many trees as it takes to find a pair at the
    threshold with a probability of ``recall``: a few for all documents, and
    more for those whose nodes stay large, so that a pair must keep together
    for up to ``levels`` levels.

    Texts that are null or have no words have no shingles, link with nothing
    and are kept.  Rows that repeat a doc_id give one result row each.
    """
    spark, similarity = documents.sparkSession, percent / 100
    texts = documents.select("doc_id", "text")
    described = staged(texts.mapInArrow(
        _describe(width), "doc_id long, n_shingles long, digest binary, tokens binary"), "shingles")
    classes = staged(described.where("n_shingles > 0").groupBy("digest")
                     .agg(F.min("doc_id").alias("doc"), F.min("tokens").alias("tokens")), "classes")
    tokens = classes.select("doc", "tokens")

    shallow, all_trees = (trees_for(recall, similarity, depth) for depth in (SHALLOW, levels))
    leaves, crowded, deep = _grow(tokens, similarity, range(shallow), small, levels)
    if all_trees > shallow and not deep.isEmpty():
        more = _grow(tokens.join(deep, "doc", "left_semi"), similarity, range(shallow, all_trees), small, levels)
        leaves, crowded = leaves.unionByName(more[0]), crowded.unionByName(more[1])
    alike = _by_node(leaves.join(tokens, "doc")).mapInArrow(_alike(similarity), "node long, doc long")
    alike = staged(alike.distinct(), "alike")
    # full sets take more room than tokens, so large groups are compared by way of a pivot
    many = staged(alike.groupBy("node").count().where(F.col("count") > TOGETHER).select("node"), "many")
    crowded = staged(crowded.unionByName(alike.join(many, "node", "left_semi")), "crowded")
    alike = alike.join(many, "node", "left_anti")
    crowded = None if crowded.isEmpty() else crowded
    wanted = alike.select("doc")
    if crowded is not None:
        wanted = wanted.unionByName(crowded.select("doc"))
    # a merge join at every size: the wanted documents grow with the table, and none of its tasks hold them all
    wanted = staged(wanted.distinct(), "wanted").hint("merge")
    sets = staged(texts.join(wanted, F.col("doc_id") == F.col("doc"), "left_semi")
                  .mapInArrow(_sets(width), "doc long, shingles binary"), "sets")
    links = _by_node(alike.join(sets, "doc")).mapInArrow(_linked(percent), "a long, b long")
    if crowded is not None:
        links = links.unionByName(_crowded_links(crowded, sets, percent, min(small, TOGETHER)))

    components = connected_components(links).withColumnRenamed("id", "doc")
    groups = staged(classes.select("digest", "doc").join(components, "doc", "left")
                    .select("digest", F.coalesce("component", "doc").alias("component")), "groups")
    component = F.coalesce("component", "doc_id")
    return described.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def run_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 0.85."""
    return near_duplicates(read(spark, folder, "documents"), percent=85)

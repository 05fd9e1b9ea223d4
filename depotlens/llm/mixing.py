"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is dealt out in blocks with equal numbers of words.  Each block goes
to the source with the highest quotient of its target and 2n + 1, where n is
the number of blocks it already has; one training shard after the other is
filled that way, which gives every source a whole number of blocks in each.
What is left of a source's target, less than a block or all of a small source,
is added to one of the shards in words.  A source then fills its words with its
documents in a seeded random order, starting again from the first when all are
used.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read, staged, with_row_keys, word_count

#: Blocks in the whole mix, at most.
BLOCKS = 2**20
WEIGHTS = (5, 2, 1)
_PLAN = "source string, source_size long, target double, taken_words long, shard_ends array<long>"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share out the sum of ``sizes`` by weight, nobody getting over ``most`` times its size.

    What a source can't take is shared by the others in the same way, until
    no source is above its limit.
    """
    targets = [0.0] * len(sizes)
    left, rest = float(sum(sizes)), sum(weights)
    # with the smallest limit for its weight first, nobody after the first that fits is above its limit
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = float(min(most * sizes[i], left * weights[i] / rest))
        left, rest = left - targets[i], rest - weights[i]
    return targets


def apportion(targets: Sequence[float], blocks: int) -> list[int]:
    """Sainte-Lague: one block after the other to the highest target / (2n + 1), ties to the first."""
    total = sum(targets)
    if not total:
        return [0] * len(targets)
    # every target rounded at this scale needs at most ``blocks``, so these are the first ones dealt
    scale = max(0.0, blocks - len(targets) / 2 - 1) / total
    dealt = [int(t * scale + 0.5) for t in targets]
    queue = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, dealt)) if t]
    heapq.heapify(queue)
    for _ in range(blocks - sum(dealt)):
        i = queue[0][1]
        dealt[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * dealt[i] + 1), i))
    return dealt


def shard_quotas(targets: Sequence[float], sizes: Sequence[int], most: int, shards: int,
                 blocks: int = BLOCKS) -> list[list[int]]:
    """For each source, how many words it fills up to the end of every shard.

    Whole blocks are apportioned.  The remainder of a target, which may be all
    of it, goes to a shard that differs from source to source.
    """
    block = max(1, -(-sum(sizes) // blocks))
    total = sum(sizes) // block
    dealt = [apportion(targets, total * (n + 1) // shards) for n in range(shards)]
    quotas = []
    for i, (target, size) in enumerate(zip(targets, sizes)):
        words = min(int(target + 0.5), most * size)
        rest = words - dealt[-1][i] * block
        quotas.append([min(words, max(0, dealt[n][i] * block + (rest if n >= i % shards or rest < 0 else 0)))
                       for n in range(shards)])
    return quotas


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3, shards: int = 8,
        seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  Sources in order
    of their names (by code point, null last) get ``weights``, repeating.
    Together they fill as many words as there are, and none goes beyond
    ``most`` times its size.  Returns ``doc_id``, ``size`` (words), ``source``,
    ``source_size``, ``target`` (its source's words in the mix), ``taken``
    (words the mix takes, repeats counted) and ``copies``, a list with
    ``words`` (from the start of the text) and ``shard`` of each use.

    A text without words has size 0 and is never taken.  Equal inputs and seeds
    give equal mixes.  One row per source passes through the driver; the number
    of sources must allow for that.
    """
    rows = documents.select("doc_id", "text", "source", F.lit(0).cast("long").alias("row"))
    return _mixed_rows(rows, weights, most, shards, seed).drop("row")


def _mixed_rows(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3, shards: int = 8,
                seed: int = 17) -> DataFrame:
    """As :func:`mix`, with the column ``row`` of ``documents`` besides."""
    # documents without an id are put in order by their texts
    turn = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)).alias("turn")
    sized = staged(documents.select("row", "doc_id", "source", word_count(F.col("text")).alias("size"), turn), "sizes")
    buckets = min(20_000, 1 + sized.count() // 500)
    sized = sized.withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    parts = staged(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "parts")
    sources = parts.groupBy("source").agg(F.sum("words").alias("words")).collect()

    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    sizes = [r.words for r in sources]
    each = [w for w, _ in zip(itertools.cycle(weights), sources)]
    targets = capped_targets(sizes, each, most)
    quotas = shard_quotas(targets, sizes, most, shards)
    plan = [(r.source, r.words, targets[i], quotas[i][-1], quotas[i]) for i, r in enumerate(sources)]
    plan = documents.sparkSession.createDataFrame(plan, _PLAN)

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    offsets = staged(offsets.join(plan, offsets.source.eqNullSafe(plan.source)).drop(plan.source), "offsets")
    within = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, placed.source.eqNullSafe(offsets.source) & (placed.bucket == offsets.bucket)).drop(
        offsets.source, offsets.bucket)

    def use(n: F.Column) -> F.Column:
        at = F.col("offset") + F.col("start") + n * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("taken_words") - at))
        return F.struct(words.alias("words"), F.size(F.filter("shard_ends", lambda end: end <= at)).alias("shard"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), use), lambda c: c["words"] > 0)
    return placed.withColumn("copies", copies).select(
        "row", "doc_id", "size", "source", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"), "copies")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents as :func:`mix` takes them, one row per use, with all their columns.

    A source's last document may be cut after the words that are still wanted.
    Rows that repeat a doc_id, or have none, count as documents of their own.
    """
    rows = with_row_keys(documents)
    uses = _mixed_rows(rows.select("row", "document.doc_id", "document.text", "document.source"), **options).select(
        "row", "size", F.explode("copies").alias("use"))
    whole, wanted = F.col("document.text"), F.col("use.words")
    words = F.regexp_extract_all(whole, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(wanted < F.col("size"), F.array_join(F.slice(words, F.lit(1), wanted.cast("int")), "")).otherwise(whole)
    return rows.join(uses, "row").select(
        *[(text if c == "text" else F.col("document").getField(c)).alias(c) for c in documents.columns])


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed with source weights 5, 2 and 1 in turn."""
    return mix(read(spark, folder, "documents"))

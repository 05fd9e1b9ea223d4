"""Quality scores from supervised subword embeddings.

A text is the average of the vectors of its words and of the character n-grams
in them, each looked up by hash; a softmax over two classes turns the average
into a score.  Vectors and softmax weights are learned together by stochastic
gradient descent on a bounded sample of labelled texts.  As everything after
the lookup is linear, a trained model is one number per hash bucket.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read

BUCKETS, DIMENSIONS, GRAMS = 2**16, 16, (2, 3, 4)
#: Labelled texts that a model learns from, at most.
SAMPLE = 3000
#: Every text ends with this, so an empty one has a feature too.
_END = zlib.crc32(b"</s>") % BUCKETS
#: So does each word that repeats the one before it.
_AGAIN = zlib.crc32(b"<again>") % BUCKETS


def _repeats(words: list[str]) -> int:
    return sum(map(eq, words, islice(words, 1, None)))


def word_buckets(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams, with marks for its ends."""
    marked = f"<{word}>"
    parts = [marked] + [marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS for part in parts]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            words = (text or "").split()
            counts = Counter({_END: 1, _AGAIN: _repeats(words)})
            for word, n in Counter(words).items():
                for bucket in word_buckets(word):
                    counts[bucket] += n
            found.append(counts)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("label"),
            pa.array([np.array([*c.keys()], "<i4").tobytes() for c in found], pa.binary()),
            pa.array([np.array([*c.values()], "<f4").tobytes() for c in found], pa.binary()),
        ], ["doc_id", "label", "buckets", "counts"])


def fit(texts: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, rate: float = 2.0,
        seed: int = 5) -> np.ndarray:
    """Train on (buckets, shares, label) and return each bucket's log-odds for label 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, 2))
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            buckets, shares, label = texts[i]
            average = shares @ vectors[buckets]
            odds = np.exp(average @ weights - (average @ weights).max())
            error = odds / odds.sum()
            error[label] -= 1
            error *= rate * (1 - step / steps)
            back = weights @ error
            weights -= np.outer(average, error)
            vectors[buckets] -= shares[:, None] * back
            step += 1
    return vectors @ (weights[:, 1] - weights[:, 0])


class _Words(dict):
    """A word's summed log-odds (real part) and number of features (imaginary part)."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> complex:
        buckets = word_buckets(word)
        value = complex(self.model[buckets].sum(), len(buckets))
        if len(self) >= 500_000:
            self.clear()
        if len(word) < 100:
            self[word] = value
        return value


def _scores(model: np.ndarray):
    known = _Words(model)

    def total(text: str | None) -> complex:
        words = (text or "").split()
        again = _repeats(words)
        return sum(map(known.__getitem__, words), complex(model[_END] + again * model[_AGAIN], 1 + again))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [total(text.as_py()) for text in batch.column("text")]
            odds = np.array([t.real / t.imag for t in totals])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))],
                                             [*batch.schema.names, "score"])
    return run


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 3 == 1


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Learn the quality label from a random ``sample`` of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Held-out
    documents, null labels and labels without a document are left out.  The
    sample's hashed features, at most one row of :data:`BUCKETS` numbers each,
    are what reaches the driver.  Without any labelled text all scores are 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id"))
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    rows = texts.mapInArrow(_features, "doc_id long, label int, buckets binary, counts binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")])
    learned = []
    for label, buckets, counts in zip(*(rows.column(c).to_pylist() for c in ("label", "buckets", "counts"))):
        counts = np.frombuffer(counts, "<f4").astype(float)
        learned.append((np.frombuffer(buckets, "<i4"), counts / counts.sum(), label))
    return fit(learned) if learned else np.zeros(BUCKETS)


def score_quality(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) to ``doc_id`` and ``text``; a null text scores as an empty one."""
    return documents.select("doc_id", "text").mapInArrow(_scores(model), "doc_id long, text string, score double")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scored in scores(iter([batch])):
                yield batch.filter(pa.array(scored.column("score").to_numpy() >= 0.5))

    scores = _scores(train(documents, labels))
    return documents.mapInArrow(keep, documents.schema)


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from those that aren't held out."""
    documents = read(spark, folder, "documents")
    scored = score_quality(documents, train(documents, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

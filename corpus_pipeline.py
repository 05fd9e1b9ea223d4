"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor left, and every one but the
last returns a table with the same columns.  When its documents have been
written and read again, a stage deletes what earlier stages needed on the way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm.common import WORD, discard_scratch, read, staged, stored, with_row_keys
from depotlens.llm.mixing import mixed_documents
from depotlens.llm.near_duplicates import near_duplicates
from depotlens.llm.packing import pack_documents
from depotlens.llm.pseudonyms import pseudonymise, session_key
from depotlens.llm.quality import good_documents


def _measured(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Texts have changed, so their lengths have too."""
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    discard_scratch(docs)
    return good_documents(docs, read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of repeated rows."""
    discard_scratch(docs)
    rows = with_row_keys(docs)
    text = F.col("document.text")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), text.alias("text"))).select(
        F.col("doc_id").alias("row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component"))
    # texts without words are in no group; of these, only rows with an equal id and text are repeats
    ids = rows.select("row", F.col("document.doc_id").alias("id"), F.when(~text.rlike(WORD), text).alias("blank"))
    wordless = F.col("component").isNull()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    kept = groups.join(ids, "row").groupBy("component", F.when(wordless, F.col("id")).alias("own"), "blank").agg(first)
    # a merge join at every size: the rows kept grow with the table
    kept = staged(kept.select("first.row"), "near-duplicates").hint("merge")
    return rows.join(kept, "row", "left_semi").select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    discard_scratch(docs)
    return _measured(pseudonymise(docs, session_key(spark)), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    discard_scratch(docs)
    return _measured(mixed_documents(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    discard_scratch(docs)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""The corpus pipeline from end to end."""

from collections import Counter

import corpus_pipeline
from depotlens.llm.mixing import mixed_documents


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0 < docs.count() < 3 * before


def test_all_stages_run(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
    assert packed.count() > 0


def test_repeated_rows_and_rows_without_id(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("one", "two", "three"))
    rows = [(7, one)] * 3 + [(5, one), (None, one), (7, two), (None, three), (None, three), (8, ""), (8, ""), (9, ""), (9, None)]
    table = spark.createDataFrame([(i, text, "a") for i, text in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert left.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(5, one), (7, two), (None, three), (8, ""), (9, ""), (9, None)])
    # one source fills its own size, so each row is used once
    mixed = Counter((r.doc_id, r.text) for r in mixed_documents(table).collect())
    assert mixed == Counter((i, text) for i, text in rows if text)

"""Incremental rules and full-table writes on small hand-built rows."""

import datetime as dt
from depotlens.sources.sinks import write_full_table

T = dt.datetime
D = dt.date


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_full_table_write_replaces_every_partition(spark, scratch):
    path = f"{scratch}/full"
    spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 1, 2))], "id int, data_date date") \
        .write.partitionBy("data_date").parquet(path)
    write_full_table(spark.createDataFrame([(3, D(2024, 1, 3))], "id int, data_date date"), path)
    assert _ids(spark.read.parquet(path)) == [3]

"""Repeatable loads on small hand-built rows: delete-and-insert, new keys,
high-water marks and validated ingest."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotlens.plans import ingest
from depotlens.sources import SchemaMismatch, read_table
from depotlens.sources.sinks import delete_insert

D = dt.date(2024, 6, 30)
NOW = dt.datetime(2024, 7, 1, 1, 0)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_delete_insert_replaces_keys_null_safely_and_reruns_idempotently(spark, scratch):
    target = f"{scratch}/t"
    schema = "k int, v string, data_date date"
    spark.createDataFrame([(1, "old", D), (2, "old", D), (None, "old", D)], schema).write \
        .partitionBy("data_date").parquet(target)
    batch = spark.createDataFrame([(2, "new-a", D), (2, "new-b", D), (None, "new", D)], schema)
    delete_insert(spark, target, batch, ["k"])
    first = _rows(spark.read.parquet(target), "k", "v")
    assert first == sorted([(1, "old"), (2, "new-a"), (2, "new-b"), (None, "new")], key=repr)
    delete_insert(spark, target, batch, ["k"])
    assert _rows(spark.read.parquet(target), "k", "v") == first


def test_delete_insert_touches_only_batch_partitions_and_empty_batch_is_a_no_op(spark, scratch):
    target = f"{scratch}/t"
    other = dt.date(2024, 6, 29)
    schema = "k int, v string, data_date date"
    spark.createDataFrame([(1, "keep", other), (1, "old", D)], schema).write.partitionBy("data_date").parquet(target)
    delete_insert(spark, target, spark.createDataFrame([(1, "new", D)], schema), ["k"])
    delete_insert(spark, target, spark.createDataFrame([], schema), ["k"])
    assert _rows(spark.read.parquet(target), "k", "v", "data_date") == sorted(
        [(1, "keep", other), (1, "new", D)], key=repr)


def test_ledger_days_reloaded_in_any_order_equal_the_source(spark, data_root, scratch):
    ledger = read_table(spark, f"{data_root}/odd", "ledger_entries")
    target = f"{scratch}/ledger"
    dates = [r[0] for r in ledger.select("entry_date").distinct().orderBy(F.desc("entry_date")).limit(40).collect()]
    ingest.load_ledger_days(spark, ledger, target, NOW, dates)
    ingest.load_ledger_days(spark, ledger, target, NOW)
    ingest.load_ledger_days(spark, ledger, target, NOW, dates[:5])
    loaded = spark.read.parquet(target)
    assert loaded.where(F.col("data_date") != F.col("entry_date")).count() == 0
    assert loaded.drop("data_date", "loaded_at").exceptAll(ledger).count() == 0
    assert ledger.exceptAll(loaded.drop("data_date", "loaded_at").select(*ledger.columns)).count() == 0


def test_new_partner_keys_are_checked_against_every_partition(spark, scratch):
    target = f"{scratch}/p"
    schema = "partner_id string, customer_no string, partner_name string, province string, key_account boolean"
    # partner ids and names are made up for the test
    first = spark.createDataFrame([("ab-1", "C1", "One", "P01", False)], schema)
    second = spark.createDataFrame([(" AB-1 ", "C1", "One again", "P01", False),
                                    ("cd-2", "C2", "Two", None, True)], schema)
    ingest.append_new_partners(spark, first, target, dt.date(2024, 1, 1), NOW)
    ingest.append_new_partners(spark, second, target, dt.date(2024, 1, 2), NOW)
    ingest.append_new_partners(spark, second, target, dt.date(2024, 1, 3), NOW)
    got = _rows(ingest.loaded_partners(spark, target), "partner_id", "partner_name")
    assert got == [("AB-1", "One"), ("CD-2", "Two")]


def test_high_water_mark_resumes_from_the_log_and_current_state_is_latest(spark, scratch):
    log = f"{scratch}/log"
    schema = "request_id string, workflow string, status string, modified_at timestamp_ntz"
    t = dt.datetime
    v1 = spark.createDataFrame([("r1", "QA_TEST", "New", t(2024, 1, 1)), ("r2", "QA_TEST", "New", t(2024, 1, 5))],
                               schema)
    v2 = spark.createDataFrame([("r1", "QA_TEST", "New", t(2024, 1, 1)), ("r2", "QA_TEST", "Done", t(2024, 2, 1)),
                                ("r3", "QA_TEST", "New", t(2024, 2, 2))], schema)
    ingest.append_since_mark(spark, v1, log, dt.date(2024, 1, 10), NOW)
    ingest.append_since_mark(spark, v2, log, dt.date(2024, 2, 10), NOW)
    ingest.append_since_mark(spark, v2, log, dt.date(2024, 2, 11), NOW)
    logged = spark.read.parquet(log)
    assert logged.where(F.col("request_id") == "R1").count() == 1
    state = _rows(ingest.current_state(logged), "request_id", "status")
    assert state == [("R1", "New"), ("R2", "Done"), ("R3", "New")]


def test_ingest_rejects_mistyped_sources(spark, scratch):
    path = f"{scratch}/bad.parquet"
    spark.createDataFrame([(1, "x")], "entry_id string, company string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "ledger_entries", path=path)


def test_ingest_quarantines_invalid_stock_lines_with_a_reason(spark, data_root, scratch):
    ledger = read_table(spark, f"{data_root}/odd", "ledger_entries")
    items = read_table(spark, f"{data_root}/odd", "item_master")
    ingest.write_ledger_ingest(spark, ledger, items, f"{scratch}/ok", f"{scratch}/bad")
    ok = spark.read.parquet(f"{scratch}/ok")
    bad = spark.read.parquet(f"{scratch}/bad")
    distinct_ids = ledger.select("entry_id").distinct().count()
    assert ok.count() + bad.count() == distinct_ids
    assert ok.join(bad, "entry_id").count() == 0
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"MISSING_ITEM", "MISSING_QUANTITY", "UNKNOWN_ITEM", "WRONG_SIGN"}
    wrong = bad.where(F.col("reason") == "WRONG_SIGN")
    assert wrong.where(~(((F.col("subtype") == "B") & (F.col("quantity") > 0))
                         | (F.col("subtype").isin("A", "H") & (F.col("quantity") < 0)))).count() == 0
    assert ok.where(F.col("item_code") != F.upper(F.trim("item_code"))).count() == 0


def test_stock_position_rerun_leaves_the_partition_unchanged(spark, data_root, scratch):
    from depotlens.plans import inventory
    from depotlens.sources import ErpTables

    t = ErpTables(spark, f"{data_root}/odd")
    report = inventory.item_stock_position(t.ledger_entries, t.order_lines, t.item_master, D)
    target = f"{scratch}/isp"
    inventory.write_item_stock_position(report, target, D, NOW)
    first = _rows(spark.read.parquet(target), "item_code", "warehouse", "closing", "data_date")
    inventory.write_item_stock_position(report, target, D, NOW + dt.timedelta(hours=1))
    again = spark.read.parquet(target)
    assert _rows(again, "item_code", "warehouse", "closing", "data_date") == first
    assert again.select("loaded_at").distinct().count() == 1
    other = dt.date(2024, 6, 29)
    inventory.write_item_stock_position(report.limit(3), target, other, NOW)
    inventory.write_item_stock_position(report.limit(2), target, D, NOW)
    assert {
        r["data_date"]: r["count"] for r in spark.read.parquet(target).groupBy("data_date").count().collect()} == {D: 2, other: 3}
    inventory.write_item_stock_position(report.limit(0), target, D, NOW)
    assert {r["data_date"] for r in spark.read.parquet(target).collect()} == {other}


def test_moments_ignore_the_time_zone_of_the_driver(spark, monkeypatch):
    import time

    from depotlens.functions import moment

    for zone in ("Asia/Ho_Chi_Minh", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert spark.range(1).select(moment(NOW).cast("string")).first()[0] == "2024-07-01 01:00:00"
    monkeypatch.undo()
    time.tzset()


def test_monthly_write_replaces_only_its_month(spark, scratch):
    from depotlens.sources.sinks import write_month

    path = f"{scratch}/monthly"
    rows = spark.createDataFrame([(dt.date(2024, 5, 1), 1), (dt.date(2024, 6, 1), 2)], "month date, v int")
    write_month(rows, path, "month", dt.date(2024, 5, 20), NOW)
    write_month(rows, path, "month", dt.date(2024, 6, 3), NOW)
    write_month(rows.withColumn("v", F.col("v") * 10), path, "month", dt.date(2024, 6, 3), NOW)
    assert _rows(spark.read.parquet(path), "data_date", "v") == [(dt.date(2024, 5, 1), 1), (dt.date(2024, 6, 1), 20)]


def test_late_rows_are_restated_through_the_daily_load(spark, scratch):
    from .tables import table

    base = dict(company=1, account="1561", entry_type="N", subtype="A", item_code="I1", warehouse="W1",
                amount=Decimal("1"))
    on_time = [dict(base, entry_id=1, entry_date=dt.date(2024, 6, 1), quantity=Decimal("1"),
                    created_at=dt.datetime(2024, 6, 1, 9)),
               dict(base, entry_id=2, entry_date=dt.date(2024, 6, 2), quantity=Decimal("1"),
                    created_at=dt.datetime(2024, 6, 2, 9))]
    late = [dict(base, entry_id=3, entry_date=dt.date(2024, 6, 1), quantity=Decimal("5"),
                 created_at=dt.datetime(2024, 6, 20, 9))]
    target = f"{scratch}/ledger"
    ingest.load_ledger_days(spark, table(spark, "ledger_entries", on_time), target, NOW)
    full = table(spark, "ledger_entries", on_time + late)
    dates = ingest.restate_late_dates(spark, full, target, NOW + dt.timedelta(days=20))
    assert [r["entry_date"] for r in dates.collect()] == [dt.date(2024, 6, 1)]
    loaded = spark.read.parquet(target)
    assert _rows(loaded, "entry_id", "data_date") == [(1, dt.date(2024, 6, 1)), (2, dt.date(2024, 6, 2)),
                                                      (3, dt.date(2024, 6, 1))]
    stamps = {r["data_date"]: r["loaded_at"] for r in loaded.select("data_date", "loaded_at").distinct().collect()}
    assert stamps[dt.date(2024, 6, 2)] == NOW


def test_sources_read_from_the_catalog_with_the_same_checks(spark, data_root):
    from depotlens.sources import ErpTables

    db = "depotlens_catalog_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    read_table(spark, f"{data_root}/sf0.001", "item_master").write.mode("overwrite").saveAsTable(f"{db}.item_master")
    items = ErpTables(spark, f"catalog:{db}").item_master
    assert items.count() == read_table(spark, f"{data_root}/sf0.001", "item_master").count()

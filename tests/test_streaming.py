"""Streams over small hand-built arrival files: a repeat arriving in a later
micro-batch counts once, a row weeks behind the others still counts, and a restart from the
checkpoint continues without loss or double counting."""

import datetime as dt
from decimal import Decimal as Dec

from depotlens import streaming

from .tables import table

T = dt.datetime
D = dt.date


def _ledger(spark, rows):
    base = dict(company=1, account="1561", entry_type="N", subtype="A", warehouse="w1", amount=Dec("1"))
    return table(spark, "ledger_entries", [dict(base, **r) for r in rows])


def _arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stock_and_daily_totals_survive_repeats_late_rows_and_restart(spark, scratch):
    source, stock_ckpt, daily_ckpt = f"{scratch}/in", f"{scratch}/ck-stock", f"{scratch}/ck-daily"
    stock_table, daily_table = f"{scratch}/stock", f"{scratch}/daily"
    first = _ledger(spark, [
        dict(entry_id=1, entry_date=D(2024, 3, 1), item_code="it-1", quantity=Dec("5"), created_at=T(2024, 3, 1, 9)),
        dict(entry_id=2, entry_date=D(2024, 3, 1), item_code="IT-1", quantity=Dec("-2"), subtype="B",
             created_at=T(2024, 3, 1, 10))])
    second = _ledger(spark, [
        dict(entry_id=2, entry_date=D(2024, 3, 1), item_code="IT-1", quantity=Dec("-2"), subtype="B",
             created_at=T(2024, 3, 1, 10)),
        dict(entry_id=3, entry_date=D(2024, 3, 1), item_code="IT-1", quantity=Dec("4"), created_at=T(2024, 3, 20))])
    third = _ledger(spark, [
        dict(entry_id=4, entry_date=D(2024, 3, 2), item_code="IT-2", quantity=Dec("1"), created_at=T(2024, 3, 21)),
        dict(entry_id=5, entry_date=D(2024, 1, 2), item_code="IT-2", quantity=Dec("9"), created_at=T(2024, 1, 2, 8)),
        dict(entry_id=1, entry_date=D(2024, 3, 1), item_code="it-1", quantity=Dec("5"), created_at=T(2024, 3, 1, 9))])
    for batch in (first, second):
        _arrive(batch, source)
    streaming.stock_position_stream(spark, source, stock_ckpt, stock_table)
    streaming.daily_ledger_totals_stream(spark, source, daily_ckpt, daily_table)
    _arrive(third, source)
    streaming.stock_position_stream(spark, source, stock_ckpt, stock_table)
    streaming.daily_ledger_totals_stream(spark, source, daily_ckpt, daily_table)
    stock = {(r["item_code"], r["warehouse"]): (r["quantity"], r["lines"])
             for r in streaming.stock_position(spark, stock_table).collect()}
    assert stock == {("IT-1", "W1"): (Dec("7.0000"), 3), ("IT-2", "W1"): (Dec("10.0000"), 2)}
    daily = {r["entry_date"]: (r["rows"], r["amount"], r["late_rows"])
             for r in streaming.daily_ledger_totals(spark, daily_table).collect()}
    assert daily == {D(2024, 3, 1): (3, Dec("3.0000"), 1), D(2024, 3, 2): (1, Dec("1.0000"), 1),
                     D(2024, 1, 2): (1, Dec("1.0000"), 0)}


def test_workflow_status_stream_folds_counts_across_batches(spark, scratch):
    source, ckpt, target = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/wf"

    def action(i, process, action_, level, at):
        return dict(action_id=i, process_id=process, workflow="RD_REQUEST", level=level, level_name="l",
                    action=action_, user_name="u", acted_at=at)

    _arrive(table(spark, "workflow_actions", [action(1, "p-1", "NEW", 0, T(2024, 1, 1)),
                                              action(2, "P-1", "APPROVAL", 1, T(2024, 1, 2))]), source)
    streaming.workflow_status_stream(spark, source, ckpt, target)
    _arrive(table(spark, "workflow_actions", [action(2, "P-1", "APPROVAL", 1, T(2024, 1, 2)),
                                              action(3, " p-1", "WAIT", 2, T(2024, 1, 3))]), source)
    streaming.workflow_status_stream(spark, source, ckpt, target)
    row = streaming.workflow_statuses(spark, target).collect()
    assert [(r["process_id"], r["wf_status"], r["done"], r["total"], r["last_action_at"]) for r in row] == [
        ("P-1", "WAIT", 1, 2, T(2024, 1, 3))]

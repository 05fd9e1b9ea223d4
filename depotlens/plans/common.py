"""Input preparation shared by the reports: de-duplicated facts with
normalised codes, item attributes, stock lines and receivable lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import code, unit_volume_or_zero
from ..sources import distinct_rows

STOCK_SUBTYPES = ["A", "B", "H"]  # receipt, issue, return


def items(item_master: DataFrame) -> DataFrame:
    """Item master keyed by normalised code, with the parsed unit volume."""
    return item_master.select(
        code("item_code").alias("item_code"), "item_name", "item_group", "item_type",
        "industry_code", "class_1", "class_2", "class_3", "class_manager",
        unit_volume_or_zero("unit_volume_text").alias("unit_volume"),
        "discontinued", "standard_cost", "moq", "make_days", "transit_days",
        "safety_factor", "origin", "main_supplier", F.trim("stock_account").alias("stock_account"),
        "first_stock_date", "modified_at")


def notes(delivery_notes: DataFrame) -> DataFrame:
    """Delivery note lines, each once, with normalised codes."""
    return distinct_rows(delivery_notes.select(
        "note_line_id", code("note_no").alias("note_no"), code("customer_no").alias("customer_no"),
        code("cost_center").alias("cost_center"), "dispatched_at", code("item_code").alias("item_code"),
        "delivered", "price", "invoice_date"), "delivery_notes")


def stock_lines(ledger_entries: DataFrame) -> DataFrame:
    """Normal stock movements (receipt, issue, return) with item and quantity, each once."""
    lines = ledger_entries.where(
        (F.col("entry_type") == "N") & F.col("subtype").isin(STOCK_SUBTYPES)
        & F.col("item_code").isNotNull() & F.col("quantity").isNotNull())
    return distinct_rows(lines.select(
        "entry_id", "company", "entry_date", F.trim("account").alias("account"), "subtype",
        code("item_code").alias("item_code"), code("warehouse").alias("warehouse"),
        "quantity", "amount"), "ledger_entries")


def receivable_lines(ledger_entries: DataFrame) -> DataFrame:
    """Receivable postings (account 131*, customer set, not a budget row), each once."""
    lines = ledger_entries.where(
        F.trim("account").startswith("131") & F.col("customer_no").isNotNull()
        & F.col("budget_version").isNull())
    return distinct_rows(lines.select(
        "entry_id", "company", "entry_date", code("customer_no").alias("customer_no"),
        code("cost_center").alias("cost_center"), "subtype", "reminder_count", "document",
        "amount"), "ledger_entries")


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)

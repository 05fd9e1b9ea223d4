"""Reading the ERP extracts.

``read_table`` reads one extract and checks it against its declared schema;
``ErpTables`` gives lazy access to all extracts below one folder.  Only the
columns a report uses are read: Spark prunes the Parquet scan to them and
pushes filters on bare columns into the reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import ROW_IDS, SCHEMAS


CATALOG_PREFIX = "catalog:"


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or mistyped."""
    declared = SCHEMAS[name]
    found = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        actual = found.get(field.name.lower())
        if actual is None:
            problems.append(f"missing column {field.name}")
        elif actual != field.dataType:
            problems.append(f"column {field.name} is {actual.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read one extract with its declared columns, in declared order.

    ``root`` is a folder of ``<table>.parquet`` extracts, or ``catalog:<db>``
    to read the metastore table ``<db>.<table>`` instead.
    """
    if path is None and root.startswith(CATALOG_PREFIX):
        df = spark.table(f"{root[len(CATALOG_PREFIX):]}.{name}")
    else:
        df = spark.read.parquet(path or table_path(root, name))
    check_schema(df, name)
    return df.select([F.col(f.name) for f in SCHEMAS[name].fields])


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Collapse exact copies of source rows.

    Project the columns a report needs first, keeping the row id: copies
    repeat every value, so ``distinct`` over (id, needed columns) removes
    exactly the copies.  It runs as a code-generated hash aggregation with
    partial de-duplication before the shuffle, and shuffles only the needed
    columns, hashed on values that include the (uniform) row id.
    """
    missing = [c for c in ROW_IDS[name] if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: keep the row id {missing} when removing copies")
    return df.distinct()


class ErpTables:
    """Lazy, schema-checked access to the extracts stored below ``root``
    (a folder, or ``catalog:<database>`` for metastore tables)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def item_master(self) -> DataFrame:
        return self.read("item_master")

    @cached_property
    def warehouse_configs(self) -> DataFrame:
        return self.read("warehouse_configs")

    @cached_property
    def partners(self) -> DataFrame:
        return self.read("partners")

    @cached_property
    def freight_tariffs(self) -> DataFrame:
        return self.read("freight_tariffs")

    @cached_property
    def demand_forecasts(self) -> DataFrame:
        return self.read("demand_forecasts")

    @cached_property
    def ledger_entries(self) -> DataFrame:
        return self.read("ledger_entries")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @cached_property
    def delivery_notes(self) -> DataFrame:
        return self.read("delivery_notes")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.read("shipments")

    @cached_property
    def work_requests(self) -> DataFrame:
        return self.read("work_requests")

    @cached_property
    def workflow_actions(self) -> DataFrame:
        return self.read("workflow_actions")

    @cached_property
    def tasks(self) -> DataFrame:
        return self.read("tasks")

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def price_lists(self) -> DataFrame:
        return self.read("price_lists")

    @cached_property
    def task_deadlines(self) -> DataFrame:
        return self.read("task_deadlines")

    @cached_property
    def web_orders(self) -> DataFrame:
        return self.read("web_orders")

"""Declared schemas of the ERP extracts.

Every report reads its inputs through these declarations, so a renamed or
retyped source column fails at read time instead of silently changing a
result.  Money, quantities and volumes are decimal(18,4); timestamps carry no
time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
N = T.DecimalType(18, 4)
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _list(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(_schema(*fields), True)


SCHEMAS: dict[str, T.StructType] = {
    "item_master": _schema(
        ("item_code", S), ("item_name", S), ("item_group", I), ("item_type", S),
        ("industry_code", S), ("class_1", S), ("class_2", S), ("class_3", S),
        ("class_manager", S), ("unit_volume_text", S), ("discontinued", B),
        ("standard_cost", N), ("moq", N), ("make_days", I), ("transit_days", I),
        ("safety_factor", N), ("origin", S), ("main_supplier", S), ("stock_account", S),
        ("first_stock_date", D), ("modified_at", TS)),
    "warehouse_configs": _schema(
        ("config_id", L), ("company", I), ("warehouse", S), ("old_code", S),
        ("warehouse_name", S), ("region", S), ("warehouse_type", S), ("from_date", D),
        ("area", N), ("max_volume", N), ("volume", N), ("active", B), ("modified_at", TS)),
    "partners": _schema(
        ("partner_id", S), ("company", I), ("customer_no", S), ("supplier_no", S),
        ("partner_name", S), ("channel", S), ("chain", S), ("store_size", S),
        ("province", S), ("urban", B), ("key_account", B), ("created_at", TS)),
    "freight_tariffs": _schema(
        ("tariff_id", L), ("carrier", S), ("province", S), ("cost_center", S),
        ("volume_from", N), ("volume_to", N), ("price", N), ("created_at", TS)),
    "demand_forecasts": _schema(
        ("item_code", S), ("region", S), ("month", D), ("quantity", N), ("created_at", TS)),
    "ledger_entries": _schema(
        ("entry_id", L), ("company", I), ("entry_date", D), ("account", S),
        ("entry_type", S), ("subtype", S), ("item_code", S), ("warehouse", S),
        ("quantity", N), ("amount", N), ("customer_no", S), ("cost_center", S),
        ("cost_unit", S), ("document", S), ("sub_document", S), ("transfer_no", S),
        ("budget_version", S), ("reminder_count", I), ("created_at", TS)),
    "order_lines": _schema(
        ("line_id", L), ("order_no", S), ("order_kind", S), ("partner_no", S),
        ("cost_center", S), ("order_date", D), ("approved", B), ("approved_at", TS),
        ("item_code", S), ("warehouse", S), ("ordered", N), ("delivered", N),
        ("pack_factor", N), ("price", N), ("currency", S), ("buyer", S),
        ("due_date", D), ("closed", B), ("created_at", TS), ("modified_at", TS)),
    "delivery_notes": _schema(
        ("note_line_id", L), ("note_no", S), ("order_no", S), ("customer_no", S),
        ("warehouse", S), ("cost_center", S), ("dispatched_at", TS), ("item_code", S),
        ("delivered", N), ("price", N), ("invoice_no", S), ("invoice_date", D),
        ("created_at", TS)),
    "shipments": _schema(
        ("shipment_id", L), ("trip_no", S), ("delivery_no", S), ("ship_date", D),
        ("direction", S), ("carrier", S), ("vehicle_id", S), ("vehicle_type", S),
        ("vehicle_capacity", N), ("partner_id", S), ("province", S), ("urban", B),
        ("cost_center", S), ("note_no", S), ("transfer_no", S), ("to_warehouse", S),
        ("pricing_type", S), ("volume", N), ("distance_km", N), ("address", S),
        ("allocated_cost", N), ("created_at", TS)),
    "work_requests": _schema(
        ("request_id", S), ("workflow", S), ("request_no", S), ("machine_id", S),
        ("item_code", S), ("vendor_no", S), ("typed_item_name", S),
        ("typed_vendor_name", S), ("is_periodic", B), ("cost_center", S),
        ("requested_by", S), ("inspector", S), ("status", S), ("description", S),
        ("requested_at", TS), ("approved_at", TS), ("active", B), ("created_at", TS),
        ("modified_at", TS)),
    "workflow_actions": _schema(
        ("action_id", L), ("process_id", S), ("workflow", S), ("level", I),
        ("level_name", S), ("action", S), ("user_name", S), ("acted_at", TS)),
    "tasks": _schema(
        ("task_id", S), ("parent_id", S), ("process_id", S), ("process_table", S),
        ("task_name", S), ("task_type", S), ("status", S), ("performer", S),
        ("manager", S), ("manager_cost_center", S), ("beneficiaries", S),
        ("hours", N), ("rating", I), ("start_date", D), ("end_date", D),
        ("completed_date", D), ("active", B), ("created_at", TS), ("modified_at", TS)),
}

SCHEMAS.update({
    "users": _schema(
        ("user_name", S), ("full_name", S), ("cost_center", S), ("region", S), ("division", S), ("job_title", S),
        ("active", B), ("gates", _list(("config_id", L), ("division", S), ("area", S), ("dock_id", L),
                                       ("dock_name", S), ("created_at", TS)))),
    "price_lists": _schema(
        ("price_id", L), ("list_code", S), ("item_code", S), ("partner_id", S), ("chain", S), ("valid_from", TS),
        ("valid_to", TS), ("price", N), ("discount", B), ("unit", S)),
    "task_deadlines": _schema(
        ("deadline_id", L), ("task_id", S), ("to_date", D), ("authorised", B), ("created_at", TS)),
    "web_orders": _schema(
        ("order_no", S), ("site", S), ("ordered_at", TS), ("carrier", S), ("tracking_no", S),
        ("lines", _list(("line_no", I), ("item_code", S), ("quantity", N), ("components", _list(
            ("item_code", S), ("valid_from", TS), ("valid_to", TS), ("active", B))))),
        ("stages", _list(("stage_no", I), ("stage", S), ("request_no", S), ("user_name", S), ("done_at", TS),
                         ("tracking_no", S), ("active", B), ("created_at", TS))),
        ("packed", _list(("item_code", S), ("quantity", N))),
        ("events", _list(("status", S), ("updated_at", TS)))),
})

# Inputs of reports whose source tables are not among the extracts above.
# They are declared so those reports can be run wherever the tables exist.
SCHEMAS.update({
    "cost_centers": _schema(("cost_center", S), ("name", S), ("company", I), ("region", S), ("channel", S),
                            ("active", B)),
    "storage_costs": _schema(("year", I), ("month", I), ("item_code", S), ("cost_center", S), ("location", S),
                             ("cost", N), ("rate", N)),
    "item_classes": _schema(("class_code", S), ("description", S)),
    "item_targets": _schema(("year", I), ("month", I), ("cost_center", S), ("partner_id", S), ("user_name", S),
                            ("item_code", S), ("quantity", N)),
    "industry_targets": _schema(("year", I), ("month", I), ("cost_center", S), ("partner_id", S),
                                ("user_name", S), ("industry_code", S), ("amount", N)),
    "agencies": _schema(("cost_center", S), ("agency_name", S)),
    "store_listings": _schema(("cost_center", S), ("partner_id", S), ("item_code", S), ("active", B)),
    "sell_out": _schema(("cost_center", S), ("partner_id", S), ("item_code", S), ("display_stock", N)),
    "promoters": _schema(("user_name", S), ("partner_id", S)),
    "coverage_targets": _schema(("cost_center", S), ("chain", S), ("item_code", S), ("target_stores", L)),
    "storage_quotas": _schema(("year", I), ("region", S), ("industry_code", S), ("target_volume", N)),
    "vehicles": _schema(("vehicle_id", S), ("number", S), ("type", S), ("tonnage", N), ("capacity", N)),
    "vehicle_configs": _schema(("tonnage", N), ("from_date", D), ("capacity", N)),
    "cost_history": _schema(("item_code", S), ("changed_at", TS), ("cost", N)),
    "service_levels": _schema(("item_code", S), ("from_date", D), ("service_level", N), ("safety_factor", N)),
    "warranty_quotas": _schema(("id", L), ("class_code", S), ("sub_class", S), ("target", N), ("improvement", N),
                               ("maximum", N), ("created_at", TS)),
})

# Columns that identify one source row; copies of a row repeat all its values,
# so de-duplicating on these keys equals de-duplicating whole rows.
ROW_IDS: dict[str, list[str]] = {
    "ledger_entries": ["entry_id"],
    "delivery_notes": ["note_line_id"],
    "workflow_actions": ["action_id"],
    "demand_forecasts": ["item_code", "month", "region"],
    "item_master": ["item_code"],
    "warehouse_configs": ["config_id"],
    "partners": ["partner_id"],
    "freight_tariffs": ["tariff_id"],
    "order_lines": ["line_id"],
    "shipments": ["shipment_id"],
    "work_requests": ["request_id"],
    "tasks": ["task_id"],
}

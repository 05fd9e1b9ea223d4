"""Every batch report by name, as a function of (spark, source folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import (
    customers, ecommerce, forecasting, ingest, inventory, logistics, maintenance, planning, projects, quality,
    replenishment, retail, sales,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # sales, pricing and receivables
    "revenue_per_m3": sales.run_revenue_per_m3,
    "new_item_sales": sales.run_new_item_sales,
    "debt_summary": sales.run_debt_summary,
    "customer_running_balance": sales.run_customer_running_balance,
    "distinct_customers_by_item_month": sales.run_distinct_customers_by_item_month,
    "approx_distinct_customers_by_item": sales.run_approx_distinct_customers_by_item,
    "dispatch_invoice_lag_quantiles": sales.run_dispatch_invoice_lag_quantiles,
    "sales_year_over_year": sales.run_sales_year_over_year,
    "chain_price_planning": sales.run_chain_price_planning,
    # customers
    "receivables_aging": customers.run_receivables_aging,
    "customer_margin": customers.run_customer_margin,
    "items_bought_together": customers.run_items_bought_together,
    "order_delivery_reconciliation": customers.run_order_delivery_reconciliation,
    "active_price_agreements": retail.run_active_price_agreements,
    # web shops
    "ecommerce_order_status": ecommerce.run_ecommerce_order_status,
    "ecommerce_order_details": ecommerce.run_ecommerce_order_details,
    # planning
    "supply_plan": planning.run_supply_plan,
    "stock_transfer_plan": planning.run_stock_transfer_plan,
    "stockout_days": planning.run_stockout_days,
    "item_abc_xyz": planning.run_item_abc_xyz,
    # inventory and warehousing
    "item_stock_position": inventory.run_item_stock_position,
    "stock_balances_by_day": inventory.run_stock_balances_by_day,
    "warehouse_utilization": inventory.run_warehouse_utilization,
    "inventory_vs_capacity": inventory.run_inventory_vs_capacity,
    "inbound_outbound_comparison": inventory.run_inbound_outbound_comparison,
    "warehouse_capacity_config": inventory.run_warehouse_capacity_config,
    "warehouse_capacity_as_of": inventory.run_warehouse_capacity_as_of,
    "ledger_warehouse_config_as_of": inventory.run_ledger_warehouse_config_as_of,
    "warehouse_code_alternate_match": inventory.run_warehouse_code_alternate_match,
    "stock_snapshot_by_region": inventory.run_stock_snapshot_by_region,
    "item_catalog": inventory.run_item_catalog,
    "item_class_roles": inventory.run_item_class_roles,
    "stock_aging": inventory.run_stock_aging,
    # logistics and fulfilment
    "shipment_volume_share": logistics.run_shipment_volume_share,
    "shipment_note_list": logistics.run_shipment_note_list,
    "shipment_tariff_as_of": logistics.run_shipment_tariff_as_of,
    "shipment_tariff_specific": logistics.run_shipment_tariff_specific,
    "truck_load_factor": logistics.run_truck_load_factor,
    "delivery_cost_summary": logistics.run_delivery_cost_summary,
    "fulfilment_sla_v1": logistics.run_fulfilment_sla_v1,
    "fulfilment_sla_v2": logistics.run_fulfilment_sla_v2,
    "inbound_transfer_report": logistics.run_inbound_transfer_report,
    "gate_assignments": logistics.run_gate_assignments,
    # replenishment
    "demand_history_error": replenishment.run_demand_history_error,
    "reorder_levels": replenishment.run_reorder_levels,
    "open_order_backlog": replenishment.run_open_order_backlog,
    "latest_purchase_per_item": replenishment.run_latest_purchase_per_item,
    "monthly_demand_pivot": replenishment.run_monthly_demand_pivot,
    "demand_trend_flags": replenishment.run_demand_trend_flags,
    "stock_replenishment": replenishment.run_stock_replenishment,
    "monthly_demand_forecast": forecasting.run_monthly_demand_forecast,
    # quality and workflows
    "qc_cost_ledger": quality.run_qc_cost_ledger,
    "qc_inspection_grid": quality.run_qc_inspection_grid,
    "workflow_status": quality.run_workflow_status,
    "latest_actions_with_ties": quality.run_latest_actions_with_ties,
    "rd_request_list": quality.run_rd_request_list,
    "qa_request_list": quality.run_qa_request_list,
    "warranty_summary": quality.run_warranty_summary,
    # task trees, projects and people
    "task_tree_roots": projects.run_task_tree_roots,
    "task_tree_leaves": projects.run_task_tree_leaves,
    "task_tree_cycles": projects.run_task_tree_cycles,
    "task_subtree_hours": projects.run_task_subtree_hours,
    "request_task_descendants": projects.run_request_task_descendants,
    "rd_plan_tasks": projects.run_rd_plan_tasks,
    "task_history": projects.run_task_history,
    "beneficiary_hours_allocation": projects.run_beneficiary_hours_allocation,
    "rd_tracking": projects.run_rd_tracking,
    "task_performance": projects.run_task_performance,
    # maintenance
    "machine_list": maintenance.run_machine_list,
    "maintenance_downtime": maintenance.run_maintenance_downtime,
    "maintenance_history": maintenance.run_maintenance_history,
    "maintenance_hours_dashboard": maintenance.run_maintenance_hours_dashboard,
    # ingest and audits
    "ledger_ingest_validated": ingest.run_ledger_ingest_validated,
    "item_master_normalized": ingest.run_item_master_normalized,
    "ledger_exact_duplicates": ingest.run_ledger_exact_duplicates,
    "late_row_restatement": ingest.run_late_row_restatement,
}

"""Hand-computed cases for the business rules, on tiny tables built here.

Item, customer, carrier and task codes below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from depotlens.operators.hierarchy import cycle_members
from depotlens.operators.joins import as_of_join
from depotlens.plans import inventory, projects, quality, replenishment

from .tables import table

T = dt.datetime
D = dt.date


def _one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def test_replenishment_levels_follow_the_worked_example(spark):
    as_of = D(2024, 11, 15)
    items = table(spark, "item_master", [dict(
        item_code="IT-1", item_name="Kettle", item_group=100, item_type="S", discontinued=False,
        make_days=20, transit_days=10, safety_factor=Dec("1.5000"), stock_account="1561",
        modified_at=T(2024, 1, 1))])
    months = [D(2023 + (10 + k) // 12, (10 + k) % 12 + 1, 1) for k in range(15)]  # 2023-11 .. 2025-01
    notes = table(spark, "delivery_notes", [dict(
        note_line_id=i, note_no=f"N{i}", order_no="O", customer_no="C1", warehouse="W1", cost_center="CC1",
        dispatched_at=T(m.year, m.month, 14, 10), item_code="it-1 ", delivered=Dec("600.0000"),
        created_at=T(m.year, m.month, 14)) for i, m in enumerate(months[:12])])
    forecasts = table(spark, "demand_forecasts", [dict(
        item_code="IT-1", region="MB", month=m, quantity=Dec("900.0000"), created_at=T(2023, 1, 1)) for m in months])
    ledger = table(spark, "ledger_entries", [dict(
        entry_id=1, company=1, entry_date=D(2024, 11, 1), account="1561", entry_type="N", subtype="A",
        item_code="IT-1", warehouse="W1", quantity=Dec("500.0000"), amount=Dec("0"), created_at=T(2024, 11, 1))])
    orders = table(spark, "order_lines", [dict(
        line_id=1, order_no="PO1", order_kind="B", partner_no="S1", cost_center="CC1", order_date=D(2024, 10, 1),
        approved=True, item_code="IT-1", warehouse="W1", ordered=Dec("400.0000"), price=Dec("1"), currency="VND",
        due_date=D(2024, 12, 10), closed=False, created_at=T(2024, 10, 1), modified_at=T(2024, 10, 1))])
    demand = _one(replenishment.demand_history_error(notes, forecasts, items, as_of))
    assert (demand["daily"], demand["hist_daily"], demand["mad"]) == (30, 20, 300)
    row = _one(replenishment.reorder_levels(notes, forecasts, items, ledger, orders, as_of))
    assert (row["safety"], row["min_level"], row["max_level"], row["rop"]) == (450, 300, 1200, 1350)
    assert (row["on_hand"], row["on_road"], row["total"]) == (500, 400, 900)
    assert row["reorder"] and row["need"] == 450 and row["days"] == -15
    assert row["order_date"] == D(2024, 10, 31)


def test_workflow_status_edge_cases(spark):
    acts = table(spark, "workflow_actions", [
        dict(action_id=1, process_id="p-only-new", workflow="RD_REQUEST", level=0, level_name="x", action="NEW",
             user_name="u", acted_at=T(2024, 1, 1)),
        dict(action_id=2, process_id="P-REJECT", workflow="RD_REQUEST", level=4, level_name="x", action="REJECT",
             user_name="u", acted_at=T(2024, 1, 2))])
    reqs = table(spark, "work_requests", [
        dict(request_id=r, workflow="RD_REQUEST", request_no=r, active=True, description="d", requested_by="u",
             requested_at=T(2024, 1, 1), created_at=T(2024, 1, 1), modified_at=T(2024, 1, 1))
        for r in ("P-ONLY-NEW", "P-NONE", "p-reject ")])
    got = {r["request_no"]: (r["wf_status"], r["progress"])
           for r in quality.rd_request_list(reqs, acts).collect()}
    assert got == {"P-ONLY-NEW": ("APPROVAL", "0/0"), "P-NONE": ("WAITSEND", "0/0"),
                   "p-reject ": ("DISAGREE", "1/1")}


def test_inspection_on_new_year_belongs_to_the_previous_iso_week_year(spark):
    lots = table(spark, "work_requests", [dict(
        request_id="L1", workflow="QC_INSPECTION", request_no="L1", inspector="qc1", status="Completed",
        active=True, description="d", requested_by="u", requested_at=T(2021, 1, 1, 9),
        created_at=T(2021, 1, 1), modified_at=T(2021, 1, 1))])
    got = {(r["grain"], r["period"]) for r in quality.qc_inspection_grid(lots).collect()}
    assert got == {("YEAR", "2021"), ("MONTH", "2021-01"), ("WEEK", "2020-W53"), ("DAY", "2021-01-01")}


def test_hours_are_shared_over_non_blank_beneficiaries(spark):
    tasks = table(spark, "tasks", [dict(
        task_id="T1", task_name="t", task_type="Project", status="Done", manager="m", manager_cost_center="CC1",
        beneficiaries="A,,b , C", hours=Dec("10.0000"), start_date=D(2024, 1, 1), active=True,
        created_at=T(2024, 1, 1), modified_at=T(2024, 1, 1))])
    got = sorted((r["cost_center"], r["allocated"]) for r in projects.beneficiary_hours_allocation(tasks).collect())
    assert got == [("A", Dec("3.33")), ("B", Dec("3.33")), ("C", Dec("3.33"))]


def test_tree_walks_ignore_parent_case_and_stop_at_cycles(spark):
    def task(tid, parent):
        return dict(task_id=tid, parent_id=parent, task_name=tid, task_type="Normal", status="New", manager="m",
                    manager_cost_center="CC1", start_date=D(2024, 1, 1), active=True, hours=Dec("1"),
                    created_at=T(2024, 1, 1), modified_at=T(2024, 1, 1))
    tasks = table(spark, "tasks", [task("ROOT", None), task("CHILD", "root "), task("GRAND", "Child"),
                                   task("X", "Y"), task("Y", "x"), task("UNDER", "X")])
    roots = {r["task_id"]: (r["root_id"], r["depth"]) for r in projects.task_tree_roots(tasks).collect()}
    assert roots["GRAND"] == ("ROOT", 2) and roots["CHILD"] == ("ROOT", 1)
    assert roots["X"] == (None, None) and roots["UNDER"] == (None, None)
    cycles = {r["task_id"]: (r["cycle_size"], r["cycle_id"]) for r in projects.task_tree_cycles(tasks).collect()}
    assert cycles == {"X": (2, "X"), "Y": (2, "X")}
    sizes = {r["task_id"]: r["subtree_size"] for r in projects.task_subtree_hours(tasks).collect()}
    assert sizes == {"ROOT": 3, "CHILD": 2, "GRAND": 1, "UNDER": 1}


def test_stock_ages_first_in_first_out(spark):
    items = table(spark, "item_master", [dict(item_code="IT-1", item_name="x", item_group=100, item_type="S",
                                              discontinued=False, stock_account="1561",
                                              standard_cost=Dec("2.0000"), modified_at=T(2024, 1, 1))])
    configs = table(spark, "warehouse_configs", [dict(
        config_id=1, company=1, warehouse="W1", warehouse_name="Main", region="MB", warehouse_type="MAIN",
        from_date=D(2020, 1, 1), active=True, modified_at=T(2020, 1, 1))])
    move = dict(company=1, account="1561", entry_type="N", item_code="IT-1", warehouse="W1", amount=Dec("0"),
                created_at=T(2024, 1, 1))
    ledger = table(spark, "ledger_entries", [
        dict(move, entry_id=1, entry_date=D(2024, 1, 1), subtype="A", quantity=Dec("10")),
        dict(move, entry_id=2, entry_date=D(2024, 11, 1), subtype="A", quantity=Dec("5")),
        dict(move, entry_id=3, entry_date=D(2024, 11, 10), subtype="B", quantity=Dec("-8"))])
    row = _one(inventory.stock_aging(ledger, items, configs, D(2024, 11, 15)))
    assert (row["age_0_30"], row["age_181_365"], row["quantity"], row["value"]) == (
        Dec("5.0000"), Dec("2.0000"), Dec("7.0000"), Dec("14.0000"))
    assert (row["warehouse_type"], row["region"]) == ("MAIN", "MB")


def test_as_of_join_breaks_start_ties_by_id_and_leaves_the_last_version_open(spark):
    versions = spark.createDataFrame(
        [("W1", D(2024, 1, 1), 1), ("W1", D(2024, 1, 1), 2), ("W1", D(2024, 3, 1), 3)],
        "wh string, from_date date, config_id long")
    facts = spark.createDataFrame([(1, "W1", D(2023, 12, 31)), (2, "W1", D(2024, 2, 15)), (3, "W1", D(2024, 3, 1)),
                                   (4, "W1", D(2025, 1, 1)), (5, "W2", D(2024, 6, 1))],
                                  "id int, warehouse string, day date")
    joined = as_of_join(facts, versions, ["warehouse"], ["wh"], F.col("day"), "from_date", [F.col("config_id").desc()])
    got = {r["id"]: r["config_id"] for r in joined.collect()}
    assert got == {1: None, 2: 2, 3: 3, 4: 3, 5: None}


def test_trend_flags_reach_up_and_down(spark):
    as_of = D(2024, 11, 15)
    items = table(spark, "item_master", [
        dict(item_code=c, item_name=c, item_group=100, item_type="S", discontinued=False, stock_account="1561",
             class_1=cls, modified_at=T(2024, 1, 1)) for c, cls in (("UP-1", "CU"), ("DOWN-1", "CD"), ("FLAT-1", "CF"))])
    monthly = {"UP-1": {7: 10, 8: 12, 9: 14, 10: 17},
               "DOWN-1": {**{m: 100 for m in range(1, 7)}, 7: 20, 8: 15, 9: 11, 10: 8},
               "FLAT-1": {6: 5, 7: 5, 8: 0, 9: 5, 10: 5}}
    rows, i = [], 0
    for code_, months in monthly.items():
        for m, units in months.items():
            i += 1
            rows.append(dict(note_line_id=i, note_no=f"N{i}", order_no="O", customer_no="C1", warehouse="W1",
                             cost_center="CC1", dispatched_at=T(2024, m, 10), item_code=code_,
                             delivered=Dec(units), created_at=T(2024, m, 10)))
    notes = table(spark, "delivery_notes", rows)
    got = {r["item_code"]: r["trend"] for r in replenishment.demand_trend_flags(notes, items, as_of).collect()}
    assert got == {"UP-1": "UP", "DOWN-1": "DOWN", "FLAT-1": None}


def test_sheet_takes_cost_and_safety_factor_in_force_on_the_run_date(spark):
    as_of = D(2024, 11, 15)
    items = table(spark, "item_master", [dict(
        item_code="IT-1", item_name="Kettle", item_group=100, item_type="S", discontinued=False, make_days=20,
        transit_days=10, safety_factor=Dec("1.0"), standard_cost=Dec("5"), stock_account="1561",
        modified_at=T(2024, 1, 1))])
    forecasts = table(spark, "demand_forecasts", [
        dict(item_code="IT-1", region="MB", month=D(2024, 11, 1), quantity=Dec("900"), created_at=T(2023, 1, 1)),
        dict(item_code="IT-1", region="MB", month=D(2024, 10, 1), quantity=Dec("120"), created_at=T(2023, 1, 1))])
    ledger = table(spark, "ledger_entries", [dict(
        entry_id=1, company=1, entry_date=D(2024, 11, 1), account="1561", entry_type="N", subtype="A",
        item_code="IT-1", warehouse="W1", quantity=Dec("10"), amount=Dec("0"), created_at=T(2024, 11, 1))])
    configs = table(spark, "warehouse_configs", [dict(
        config_id=1, company=1, warehouse="W1", warehouse_name="Main", region="MB", warehouse_type="MAIN",
        from_date=D(2020, 1, 1), active=True, modified_at=T(2020, 1, 1))])
    empty_notes = table(spark, "delivery_notes", [])
    empty_orders = table(spark, "order_lines", [])
    costs = table(spark, "cost_history", [dict(item_code="it-1", changed_at=T(2024, 1, 1), cost=Dec("7")),
                                          dict(item_code="IT-1", changed_at=T(2024, 11, 15, 18), cost=Dec("8")),
                                          dict(item_code="IT-1", changed_at=T(2024, 12, 1), cost=Dec("9"))])
    levels = table(spark, "service_levels", [dict(item_code="IT-1", from_date=D(2024, 6, 1), safety_factor=Dec("2")),
                                             dict(item_code="IT-1", from_date=D(2025, 1, 1), safety_factor=Dec("3"))])
    row = _one(replenishment.stock_replenishment(items, forecasts, empty_notes, empty_orders, ledger, configs, as_of,
                                                 cost_history=costs, service_levels=levels))
    assert row["stock_value"] == Dec("80.0000")
    plain = _one(replenishment.stock_replenishment(items, forecasts, empty_notes, empty_orders, ledger, configs, as_of))
    assert plain["stock_value"] == Dec("50.0000")
    assert (row["mad"], row["safety"], plain["safety"]) == (10, 20, 10)


def test_sheet_lists_stock_without_demand_and_supply_by_month(spark):
    as_of = D(2024, 11, 15)
    item = dict(item_name="Kettle", item_group=100, item_type="S", discontinued=False, make_days=20, transit_days=10,
                safety_factor=Dec("1"), standard_cost=Dec("5"), stock_account="1561", modified_at=T(2024, 1, 1))
    items = table(spark, "item_master", [dict(item, item_code="STOCK"), dict(item, item_code="NOTHING"),
                                         dict(item, item_code="PART", item_group=500), dict(item, item_code="SOLD")])
    forecasts = table(spark, "demand_forecasts", [
        dict(item_code="SOLD", region="MB", month=D(2024, 11, 1), quantity=Dec("900"), created_at=T(2023, 1, 1))])
    notes = table(spark, "delivery_notes", [dict(
        note_line_id=1, note_no="N1", order_no="O", customer_no="C1", warehouse="W1", cost_center="CC1",
        dispatched_at=T(2023, 11, 10), item_code="SOLD", delivered=Dec("7"), created_at=T(2023, 11, 10))])
    posted = dict(company=1, entry_date=D(2024, 11, 1), account="1561", entry_type="N", subtype="A", amount=Dec("0"),
                  created_at=T(2024, 11, 1))
    ledger = table(spark, "ledger_entries", [
        dict(posted, entry_id=1, item_code="STOCK", warehouse="W1", quantity=Dec("10")),
        dict(posted, entry_id=2, item_code="STOCK", warehouse="W2", quantity=Dec("4")),
        dict(posted, entry_id=3, item_code="PART", warehouse="W1", quantity=Dec("9"))])
    place = dict(company=1, from_date=D(2020, 1, 1), active=True, modified_at=T(2020, 1, 1))
    configs = table(spark, "warehouse_configs", [
        dict(place, config_id=1, warehouse="W1", warehouse_name="Main", region="MB", warehouse_type="MAIN"),
        dict(place, config_id=2, warehouse="W2", warehouse_name="Road", region="MN", warehouse_type="TRANSIT")])
    line = dict(order_no="P", partner_no="S1", item_code="SOLD", warehouse="W1", cost_center="CC1", approved=True,
                closed=False, order_date=D(2024, 10, 1), currency="VND", price=Dec("1"), created_at=T(2024, 10, 1),
                modified_at=T(2024, 10, 1))
    orders = table(spark, "order_lines", [
        dict(line, line_id=1, order_kind="B", ordered=Dec("20"), due_date=D(2024, 11, 30)),
        dict(line, line_id=2, order_kind="B", ordered=Dec("30"), delivered=Dec("0"), due_date=D(2025, 1, 1)),
        dict(line, line_id=3, order_kind="B", ordered=Dec("40"), delivered=Dec("1"), due_date=D(2025, 1, 1)),
        dict(line, line_id=4, order_kind="K", ordered=Dec("8"), delivered=Dec("3"), due_date=D(2024, 12, 1)),
        dict(line, line_id=5, order_kind="V", ordered=Dec("8"), delivered=Dec("9"), due_date=D(2024, 12, 1))])
    rows = {r["item_code"]: r for r in replenishment.stock_replenishment(
        items, forecasts, notes, orders, ledger, configs, as_of).collect()}
    assert set(rows) == {"STOCK", "SOLD"}
    stock, sold = rows["STOCK"], rows["SOLD"]
    assert (stock["on_hand"], stock["total"], stock["transit_mn"], stock["transit_mb"], stock["daily"]) == (10, 10, 4, 0, 0)
    assert (sold["on_road_m0"], sold["on_road_m1"], sold["on_road_m2"], sold["on_road"], sold["total"]) == (20, 0, 30, 50, 50)
    assert (sold["booked_m1"], sold["booked_blanket"], sold["sales_backlog"]) == (5, 5, 0)
    # 900 units in 90 days are 10 a day; 7 units delivered that nobody planned are an error of 7 / 12, rounded to 1
    assert (sold["daily"], sold["mad"], sold["sum_min"], sold["need"]) == (10, 1, 300, 251)
    assert (sold["need_value"], sold["min_value"], sold["max_value"]) == (1255, 500, 2000)
    assert sold["delivered_same_month_last_year"] == 7


def test_cycles_below_and_beside_long_chains(spark):
    # P1 <- P2 <- ... <- P300 is a plain chain; C1..C5 a cycle with a chain of 70 below it; S its own parent.
    links = [(f"P{i}", f"P{i - 1}" if i > 1 else None) for i in range(1, 301)]
    links += [(f"C{i}", f"C{i % 5 + 1}") for i in range(1, 6)] + [("H1", "C3")]
    links += [(f"H{i}", f"H{i - 1}") for i in range(2, 71)] + [("S", "S")]
    nodes = spark.createDataFrame(links, "_id string, _parent string")
    found = {r["_id"]: (r["cycle_size"], r["cycle_id"]) for r in cycle_members(nodes).collect()}
    assert found == {f"C{i}": (5, "C1") for i in range(1, 6)} | {"S": (1, "S")}
    assert cycle_members(nodes.where("_parent IS NULL")).count() == 0

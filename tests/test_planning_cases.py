"""Worked examples of the planning, customer and web-order reports.  All codes,
names and amounts are made up for the tests; expected values are worked out
by hand in the comments."""

import datetime as dt
from decimal import Decimal as Dec

import pytest

from depotlens.plans import customers, ecommerce, planning, projects, retail

from .tables import table

T = dt.datetime
D = dt.date


def _item(code, **more):
    return dict(dict(item_code=code, item_name=f"name {code}", item_group=100, item_type="S", discontinued=False,
                     stock_account="1561", modified_at=T(2024, 1, 1)), **more)


def _move(n, day, quantity, **more):
    return dict(dict(entry_id=n, company=1, entry_date=day, account="1561", entry_type="N", subtype="A",
                     item_code="A", warehouse="W", quantity=Dec(quantity), amount=Dec(0), created_at=T(2024, 1, 1)), **more)


def _note(n, item, quantity, price="1", **more):
    return dict(dict(note_line_id=n, note_no="N1", order_no="O1", customer_no="C1", warehouse="W", cost_center="CC",
                     dispatched_at=T(2024, 5, 2), item_code=item, delivered=Dec(quantity),
                     price=None if price is None else Dec(price), created_at=T(2024, 5, 2)), **more)


def test_planned_orders_keep_the_safety_stock(spark):
    # 90 units a month are forecast and none were sold, so the error is 90 and safety 90 x 1 = 90.
    # November: 100 + 0 - 90 = 10, 80 short, two lots of 50.  December: 110 + 30 - 90 = 50, 40 short, one lot.
    # January: 100 - 90 = 10, two lots.  February: 110 - 90 = 20, 70 short, two lots.  March: 120 - 90 = 30, two lots.
    # April: 130 - 90 = 40, one lot.
    months = [D(2023 + (10 + k) // 12, (10 + k) % 12 + 1, 1) for k in range(18)]
    forecasts = table(spark, "demand_forecasts", [
        dict(item_code="a ", region="MB", month=m, quantity=Dec(90), created_at=T(2023, 1, 1)) for m in months])
    items = table(spark, "item_master", [_item("A", safety_factor=Dec(1), moq=Dec(50), make_days=20, transit_days=10)])
    orders = table(spark, "order_lines", [dict(
        line_id=1, order_no="P1", order_kind="B", partner_no="S", cost_center="CC", order_date=D(2024, 10, 1),
        approved=True, item_code="A", warehouse="W", ordered=Dec(30), price=Dec(1), currency="VND",
        due_date=D(2024, 12, 31), closed=False, created_at=T(2024, 10, 1), modified_at=T(2024, 10, 1))])
    plan = planning.supply_plan(items, forecasts, table(spark, "delivery_notes", []),
                                table(spark, "ledger_entries", [_move(1, D(2024, 11, 1), 100)]), orders)
    rows = sorted(plan.collect(), key=lambda r: r["month"])
    assert [(int(r["opening"]), r["incoming"], int(r["planned"]), int(r["closing"])) for r in rows] == [
        (100, 0, 100, 110), (110, 30, 50, 100), (100, 0, 100, 110), (110, 0, 100, 120), (120, 0, 100, 130),
        (130, 0, 50, 90)]
    assert rows[0]["order_by"] == D(2024, 10, 2)


def test_the_largest_surplus_serves_the_largest_shortage_first(spark):
    # North needs 100 and has 10, the centre has 60 to spare, the south 50: the centre gives all, the south the rest.
    configs = table(spark, "warehouse_configs", [dict(
        config_id=i, company=1, warehouse=w, warehouse_name=w, region=r, warehouse_type="MAIN", from_date=D(2020, 1, 1),
        active=True, modified_at=T(2020, 1, 1)) for i, (w, r) in enumerate([("W1", "MB"), ("W2", "MT"), ("W3", "MN")])])
    ledger = table(spark, "ledger_entries", [_move(i, D(2024, 11, 1), q, warehouse=w)
                                             for i, (w, q) in enumerate([("W1", 10), ("W2", 60), ("W3", 50)])])
    forecasts = table(spark, "demand_forecasts", [dict(
        item_code="A", region="MB", month=m, quantity=Dec(50), created_at=T(2023, 1, 1))
        for m in (D(2024, 11, 1), D(2024, 12, 1))])
    rows = planning.stock_transfer_plan(ledger, configs, forecasts, table(spark, "item_master", [_item("A")])).collect()
    assert sorted((r["from_region"], r["to_region"], r["units"]) for r in rows) == [("MN", "MB", 30), ("MT", "MB", 60)]


def test_shortages_span_days_without_lines(spark):
    # W: 5 left from May; gone on 3 June, still nothing after a line of 0 on the 5th, refilled on the 9th (6 days out),
    # gone again from the 29th (2 days).  No warehouse: first line on 28 June, 3 days, all in stock.
    ledger = table(spark, "ledger_entries", [
        _move(1, D(2024, 5, 7), 5), _move(2, D(2024, 6, 3), -5, subtype="B"), _move(3, D(2024, 6, 5), 0),
        _move(4, D(2024, 6, 9), 4), _move(5, D(2024, 6, 29), -6, subtype="B"), _move(6, D(2024, 7, 1), 100),
        _move(7, D(2024, 6, 28), 2, warehouse=None), _move(8, D(2024, 7, 2), 1, warehouse="LATER"),
        _move(9, D(2024, 6, 1), 1, item_code="OLD")])
    items = table(spark, "item_master", [_item("A"), _item("OLD", discontinued=True)])
    rows = {r["warehouse"]: r for r in planning.stockout_days(ledger, items).collect()}
    assert set(rows) == {"W", None}
    w, none = rows["W"], rows[None]
    assert (w["days"], w["out_days"], w["longest_out"], w["lowest"], w["closing"]) == (30, 8, 6, -2, -2)
    assert (none["days"], none["out_days"], none["longest_out"], none["closing"]) == (3, 0, 0, 2)


def test_items_are_ranked_over_all_ranges(spark):
    # 80, 10, 5 and 5 of 100: the items above hold 0, 80, 90 and 95 percent.
    units = {"D": 5, "B": 10, "C": 5, "A": 80}
    notes = table(spark, "delivery_notes", [_note(i, c, u) for i, (c, u) in enumerate(units.items())]
                  + [_note(9, "UNKNOWN", 1000)])
    items = table(spark, "item_master", [_item(c) for c in units])
    rows = sorted(planning.item_abc_xyz(notes, items).collect(), key=lambda r: r["rank"])
    assert [(r["item_code"], r["rank"], r["share_before"], r["abc"]) for r in rows] == [
        ("A", 1, 0.0, "A"), ("B", 2, 80.0, "B"), ("C", 3, 90.0, "B"), ("D", 4, 95.0, "C")]
    # one month of twelve: mean u/12, spread u x sqrt(11)/12
    assert all(r["xyz"] == "Z" and r["variation"] == pytest.approx(11 ** 0.5) for r in rows)
    steady = [_note(i, "A", 7, dispatched_at=T(2023 + (i + 10) // 12, (i + 10) % 12 + 1, 20)) for i in range(12)]
    row = planning.item_abc_xyz(table(spark, "delivery_notes", steady), items).first()
    assert (row["variation"], row["xyz"], row["abc"]) == (0.0, "X", "A")


def test_items_without_revenue_hold_no_share(spark):
    notes = table(spark, "delivery_notes", [_note(1, "A", 1, None), _note(2, "B", 1, None)])
    items = table(spark, "item_master", [_item("A"), _item("B")])
    assert [(r["abc"], r["share_before"]) for r in planning.item_abc_xyz(notes, items).collect()] == [("A", 0.0)] * 2
    assert planning.item_abc_xyz(table(spark, "delivery_notes", []), items).count() == 0


def test_payments_settle_the_oldest_debts(spark):
    def line(n, customer, day, amount, centre="CC"):
        return dict(entry_id=n, company=1, entry_date=day, account="1311", entry_type="N", subtype="K", document="D",
                    customer_no=customer, cost_center=centre, amount=Dec(amount), created_at=T(2024, 1, 1))

    ledger = table(spark, "ledger_entries", [
        # 100 of June are settled by 130 paid before and after; of October's 80, 50 stay open (70 days old)
        line(1, "C1", D(2024, 6, 1), 100), line(2, "C1", D(2024, 5, 1), -60), line(3, "C1", D(2024, 12, 30), -70, "X"),
        line(4, "C1", D(2024, 10, 22), 80), line(5, "C1", D(2024, 12, 31), 5), line(6, "C1", D(2025, 1, 1), 999),
        line(7, "C2", D(2024, 12, 1), 10), line(8, "C2", D(2024, 12, 2), -25),
        line(9, "C3", D(2024, 1, 1), 7), line(10, "C3", D(2024, 1, 1), -7)])
    rows = {r["customer_no"]: r.asDict() for r in customers.receivables_aging(ledger).collect()}
    bands = list(customers.AGE_BANDS)
    assert [rows["C1"][b] for b in bands] == [5, 0, 50, 0, 0]
    assert (rows["C1"]["oldest_open"], rows["C1"]["unapplied"], rows["C1"]["balance"]) == (D(2024, 10, 22), 0, 55)
    assert (rows["C2"]["unapplied"], rows["C2"]["balance"], rows["C2"]["oldest_open"]) == (-15, -15, None)
    assert (rows["C3"]["balance"], rows["C3"]["open_over"]) == (0, 0)
    for row in rows.values():
        assert sum(row[b] for b in bands) + row["unapplied"] == row["balance"]


def test_freight_follows_the_lines_of_its_note(spark):
    # N1 has 300 of revenue from C1 and 100 from C2, so 80 of freight splits 60 : 20.  N2 has none: halves.
    notes = table(spark, "delivery_notes", [
        _note(1, "A", 3, "100"), _note(2, "A", 1, "100", customer_no="C2"),
        _note(3, "B", 1, None, note_no="N2"), _note(4, "B", 1, None, note_no="N2", customer_no="C2")])
    ship = dict(trip_no="T", ship_date=D(2024, 5, 2), direction="OUT", carrier="V", vehicle_id="V", partner_id="P",
                province="P01", urban=True, cost_center="CC", pricing_type="FULL", volume=Dec(1), distance_km=Dec(1),
                address="x", created_at=T(2024, 5, 2))
    shipments = table(spark, "shipments", [
        dict(ship, shipment_id=1, delivery_no="D1", note_no="n1 ", allocated_cost=Dec(80)),
        dict(ship, shipment_id=2, delivery_no="D2", note_no="N2", allocated_cost=Dec(10)),
        dict(ship, shipment_id=3, delivery_no="D3", note_no="NONE", allocated_cost=Dec(500)),
        dict(ship, shipment_id=4, delivery_no="D4", note_no=None, allocated_cost=Dec(500))])
    items = table(spark, "item_master", [_item("A", standard_cost=Dec(40)), _item("B")])
    rows = {r["customer_no"]: r for r in customers.customer_margin(
        notes, items, shipments, table(spark, "freight_tariffs", [])).collect()}
    assert (rows["C1"]["freight"], rows["C1"]["margin"], rows["C1"]["margin_pct"]) == (65.0, 115.0, pytest.approx(115 / 3))
    assert (rows["C2"]["freight"], rows["C2"]["margin"]) == (25.0, 35.0)


def test_lift_compares_baskets_with_chance(spark):
    # Five baskets: AB, AB, AC, B, D.  A is in 3, B in 3, both in 2: lift 2 x 5 / 9.
    baskets = ["AB", "BA", "AC", "B", "D"]
    notes = table(spark, "delivery_notes", [_note(10 * n + i, c, 1, note_no=f"N{n}") for n, b in enumerate(baskets)
                                            for i, c in enumerate(b)] + [_note(99, "A", 0, note_no="N4")])
    rows = {(r["item_a"], r["item_b"]): r for r in customers.items_bought_together(notes).collect()}
    assert set(rows) == {("A", "B"), ("A", "C")}
    ab = rows["A", "B"]
    assert (ab["together"], ab["notes_a"], ab["notes_b"]) == (2, 3, 3) and ab["lift"] == pytest.approx(10 / 9)
    assert rows["A", "C"]["confidence_ba"] == 1.0


def test_orders_are_checked_against_notes(spark, scratch):
    def order(n, no, item, delivered, kind="V"):
        return dict(line_id=n, order_no=no, order_kind=kind, partner_no="C", cost_center="CC", order_date=D(2024, 1, 1),
                    approved=True, item_code=item, warehouse="W", ordered=Dec(9), delivered=delivered, price=Dec(1),
                    currency="VND", due_date=D(2024, 1, 1), closed=False, created_at=T(2024, 1, 1),
                    modified_at=T(2024, 1, 1))

    orders = table(spark, "order_lines", [
        order(1, "O1", "A", Dec(5)), order(2, "O1", "B", Dec(2)), order(3, "O1", "C", None), order(4, "O1", "D", Dec(1)),
        order(5, "O9", "A", Dec(1), "B")])
    notes = table(spark, "delivery_notes", [
        _note(1, "A", 4, invoice_no="I"), _note(2, "A", 1), _note(2, "A", 1), _note(3, "D", 3), _note(4, "E", 1),
        _note(5, "A", 1, order_no="O9")])
    checked = customers.write_reconciliation(orders, notes, f"{scratch}/out")
    rows = {(r["order_no"], r["item_code"]): r for r in checked.collect()}
    assert {k: r["status"] for k, r in rows.items()} == {
        ("O1", "A"): "MATCH", ("O1", "B"): "NO_NOTE", ("O1", "C"): "MATCH", ("O1", "D"): "DIFFERENT",
        ("O1", "E"): "NO_ITEM", ("O9", "A"): "NO_ORDER"}
    assert rows["O1", "A"]["unbilled"] == 1 and rows["O1", "D"]["difference"] == -2
    assert spark.read.parquet(f"{scratch}/out/follow_up").count() == 4


def test_web_order_items_show_their_furthest_stage_and_the_bundle_of_their_day(spark):
    def part(item, start, end=None, active=True):
        return dict(item_code=item, valid_from=start, valid_to=end, active=active)

    def stage(n, name, day, active=True, tracking=None, user="u1"):
        return dict(stage_no=n, stage=name, request_no=f"R{n}", user_name=user, done_at=T(2024, 5, day),
                    tracking_no=tracking, active=active, created_at=T(2024, 5, day))

    orders = table(spark, "web_orders", [
        dict(order_no="W1", site="SAN1", ordered_at=T(2024, 5, 10), carrier="V", tracking_no="OWN", lines=[
            dict(line_no=1, item_code="SET ", quantity=Dec(2), components=[
                part("OLD", T(2024, 1, 1)), part("POT", T(2024, 3, 1)), part("lid", T(2024, 3, 1), T(2024, 5, 10)),
                part("NEXT", T(2024, 5, 11)), part("GONE", T(2024, 4, 1), active=False)]),
            dict(line_no=2, item_code="cup", quantity=Dec(1), components=[]),
            dict(line_no=3, item_code="CUP", quantity=Dec(3), components=[])],
            stages=[stage(1, "PICKING", 11), stage(2, "PACKED", 12), stage(3, "PACKED", 14, user="stranger"),
                    stage(4, "OUT", 15, active=False, tracking="WITHDRAWN")],
            packed=[dict(item_code="LID", quantity=Dec(1)), dict(item_code="LID", quantity=Dec(1))],
            events=[dict(status="PROCESSED", updated_at=T(2024, 5, 12)), dict(status="PROCESSED", updated_at=T(2024, 5, 11)),
                    dict(status="SHIPPED", updated_at=T(2024, 5, 16))]),
        dict(order_no="W2", site="SAN2", ordered_at=T(2024, 5, 10), carrier="V", lines=[
            dict(line_no=1, item_code="CUP", quantity=Dec(1), components=[])],
            stages=[stage(1, "OUT", 11, tracking="HAND")], packed=[], events=[]),
        dict(order_no="W3", site="SAN2", ordered_at=T(2024, 5, 10), carrier="V", lines=[
            dict(line_no=1, item_code="CUP", quantity=Dec(1), components=[])], stages=[], packed=[], events=[])])
    users = table(spark, "users", [dict(user_name="u1", full_name="User One")])
    items = table(spark, "item_master", [_item("CUP")])
    rows = {(r["order_no"], r["item_code"]): r for r in
            ecommerce.ecommerce_order_details(orders, users, items).collect()}
    assert set(rows) == {("W1", "SET"), ("W1", "CUP"), ("W2", "CUP")}
    bundle, cup = rows["W1", "SET"], rows["W1", "CUP"]
    assert (bundle["parts"], bundle["quantity"], bundle["item_name"]) == ("LID, POT", 2, None)
    assert (cup["parts"], cup["quantity"], cup["item_name"]) == ("", 4, "name CUP")
    assert (cup["stage"], cup["stage_at"], cup["picked_by"], cup["boxed_by"]) == ("PACKED", T(2024, 5, 14), "User One", "stranger")
    assert (cup["tracking_no"], cup["marketplace_ready_at"]) == ("OWN", T(2024, 5, 12))
    assert (rows["W2", "CUP"]["tracking_no"], rows["W2", "CUP"]["marketplace_ready_at"]) == ("HAND", None)
    recent = ecommerce.ecommerce_order_status(orders, users, items, D(2024, 5, 12), T(2024, 5, 13)).collect()
    assert {(r["order_no"], r["event_date"]) for r in recent} == {("W1", D(2024, 5, 14))}


def test_prices_hold_on_both_ends_of_their_interval(spark):
    at = T(2024, 6, 15)

    def line(n, start=T(2024, 1, 1), end=T(2024, 12, 31), item="a ", price="10", discount=False):
        return dict(price_id=n, list_code="BASE", item_code=item, valid_from=start, valid_to=end,
                    price=None if price is None else Dec(price), discount=discount, unit="CAI")

    prices = table(spark, "price_lists", [
        line(1, start=at), line(2, end=at), line(3, start=at + dt.timedelta(seconds=1)),
        line(4, end=at - dt.timedelta(seconds=1)), line(5, discount=True), line(6, item="OLD"), line(7, price=None)])
    items = table(spark, "item_master", [_item("A", class_1="c1", class_2="g1"), _item("OLD", discontinued=True)])
    classes = table(spark, "item_classes", [dict(class_code="C1", description="Kettles")])
    rows = retail.active_price_agreements(prices, items, table(spark, "partners", []), at, classes).collect()
    assert sorted((r["price_id"], r["class_name"], r["group_name"]) for r in rows) == [(1, "Kettles", None), (2, "Kettles", None)]


def test_repeated_deadlines_count_where_the_work_is_done(spark):
    requests = table(spark, "work_requests", [dict(
        request_id="R1", workflow="RD_REQUEST", request_no="RD1", active=True, description="d", requested_by="u",
        requested_at=T(2024, 1, 1), created_at=T(2024, 1, 1), modified_at=T(2024, 1, 1))])

    def task(name, performer, parent=None, process=None, end=D(2024, 1, 31), done=None):
        return dict(task_id=name, parent_id=parent, process_id=process, task_name=name, task_type="Project",
                    status="Done" if done else "Doing", performer=performer, manager="m", manager_cost_center="CCM",
                    start_date=D(2024, 1, 1), end_date=end, completed_date=done, active=True, created_at=T(2024, 1, 1),
                    modified_at=T(2024, 1, 1))

    tasks = table(spark, "tasks", [
        task("T1", "ann", process="r1", done=D(2024, 1, 16)),  # due 11 January: 10 days planned, 5 over
        task("T2", "bob", parent="t1", done=D(2024, 1, 20)),  # its one deadline is no repeated change
        task("T3", "nobody", parent="T1"),  # open: the whole plan of 30 days is over
        task("T4", "bob", parent="T2")])  # two levels below the request
    deadlines = table(spark, "task_deadlines", [
        dict(deadline_id=i, task_id=t, to_date=D(2024, 1, day), authorised=ok, created_at=T(2023, 12, i))
        for i, (t, day, ok) in enumerate([("t1", 11, True), ("T1", 14, True), ("T1", 30, False), ("T2", 21, True)], 1)])
    users = table(spark, "users", [dict(user_name="ann", cost_center="CC1"), dict(user_name="bob", cost_center="CC2")])
    rows = {r["department"]: r for r in projects.rd_tracking(requests, tasks, deadlines, users).collect()}
    got = {k: (r["tasks"], r["planned_days"], r["overrun_days"], r["efficiency"], r["deadline_changes"], r["days_moved"])
           for k, r in rows.items()}
    assert got == {"CC1": (1, 10, 5, 67.0, 2, 3), "CC2": (1, 20, 0, 100.0, 0, 0), "CCM": (1, 30, 30, 50.0, 0, 0)}

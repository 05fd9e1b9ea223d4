"""Reports over tables of other systems (storage costs, targets, store listings
and sell-out, warranty quotas), checked on tiny hand-built tables.  All codes and names are made up for the
tests."""

import datetime as dt
from decimal import Decimal as Dec

from depotlens.plans import inventory, retail

from .tables import table

T = dt.datetime
D = dt.date


def _item(code, **kw):
    return dict(dict(item_code=code, item_name=f"name {code}", item_group=100, item_type="S", discontinued=False,
                     stock_account="1561", modified_at=T(2024, 1, 1)), **kw)


def test_targets_keep_positive_rows_and_drop_the_all_industry_row(spark):
    partners = table(spark, "partners", [dict(partner_id="P1", company=1, partner_name="Store 1", channel="MT",
                                              key_account=False, created_at=T(2020, 1, 1))])
    users = table(spark, "users", [dict(user_name="u1", full_name="Promoter One")])
    agencies = table(spark, "agencies", [dict(cost_center="CC1", agency_name="Agency")])
    items = table(spark, "item_targets", [
        dict(year=2024, month=3, cost_center="cc1", partner_id="p1", user_name="u1", item_code="A", quantity=Dec("5")),
        dict(year=2024, month=3, cost_center="CC1", partner_id="P1", user_name="u1", item_code="B", quantity=Dec("0"))])
    industries = table(spark, "industry_targets", [
        dict(year=2024, month=3, cost_center="CC1", partner_id="P1", user_name="u1", industry_code="GD",
             amount=Dec("100")),
        dict(year=2024, month=3, cost_center="CC1", partner_id="P1", user_name="u1", industry_code="ALL",
             amount=Dec("900"))])
    rows = retail.sales_targets(items, industries, partners, users, agencies).collect()
    got = sorted((r["target_type"], r["item_code"] or r["industry_code"], r["store_name"], r["promoter_name"],
                  r["agency_name"], r["month_start"]) for r in rows)
    assert got == [("INDUSTRY", "GD", "Store 1", "Promoter One", "Agency", D(2024, 3, 1)),
                   ("ITEM", "A", "Store 1", "Promoter One", "Agency", D(2024, 3, 1))]


def test_coverage_counts_each_staffed_store_once_with_size_weights(spark):
    partners = table(spark, "partners", [
        dict(partner_id=p, company=1, partner_name=p, channel="MT", chain="CH1", store_size=size, key_account=False,
             created_at=T(2020, 1, 1)) for p, size in (("S1", "L"), ("S2", "M"), ("S3", "S"))])
    listings = table(spark, "store_listings", [
        dict(cost_center="CC1", partner_id=p, item_code="A", active=True) for p in ("S1", "S1", "S2", "S3")])
    sell_out = table(spark, "sell_out", [
        dict(cost_center="CC1", partner_id="S1", item_code="A", display_stock=Dec("4")),
        dict(cost_center="CC1", partner_id="S1", item_code="A", display_stock=Dec("2")),
        dict(cost_center="CC1", partner_id="S3", item_code="A", display_stock=Dec("0")),
        dict(cost_center="CC1", partner_id="S2", item_code="B", display_stock=Dec("1"))])
    promoters = table(spark, "promoters", [dict(user_name="u1", partner_id="S1"), dict(user_name="u2", partner_id="S2"),
                                           dict(user_name="u3", partner_id="S2")])
    targets = table(spark, "coverage_targets", [dict(cost_center="CC1", chain="CH1", item_code="A", target_stores=3)])
    rows = {r["item_code"]: r for r in retail.sellout_coverage(listings, sell_out, promoters, partners, targets)
            .collect()}
    a = rows["A"]
    assert (a["listed_stores"], a["planned_coverage"], a["actual_coverage"]) == (3, 2, 1)
    assert (a["planned_weighted"], a["actual_weighted"], a["displaying_l"], a["target_stores"]) == (5, 3, 1, 3)
    b = rows["B"]
    assert (b["listed_stores"], b["actual_coverage"], b["target_stores"]) == (0, 1, None)


def test_storage_cost_is_cost_times_rate_with_labels_and_trade_flag(spark):
    items = table(spark, "item_master", [_item("A")])
    centres = table(spark, "cost_centers", [dict(cost_center="CC1", name="North GT", channel="GT"),
                                            dict(cost_center="CC2", name="South MT", channel="MT")])
    costs = table(spark, "storage_costs", [
        dict(year=2024, month=2, item_code="a", cost_center="cc1", location="MB", cost=Dec("100"), rate=Dec("1.5")),
        dict(year=2024, month=2, item_code="A", cost_center="CC2", location="MN", cost=Dec("80"), rate=None),
        dict(year=2024, month=2, item_code="A", cost_center="CC2", location="MT", cost=Dec("80"), rate=Dec("0"))])
    rows = sorted(inventory.storage_costs(spark, costs, centres, items).collect(), key=lambda r: r["cost_center"])
    assert [(r["cost_center"], r["location_label"], r["general_trade"], r["cost"], r["month"]) for r in rows] == [
        ("CC1", "North", True, Dec("150.0000"), D(2024, 2, 1)), ("CC2", "South", False, Dec("80.0000"), D(2024, 2, 1))]


def test_warranty_quota_prefers_the_specific_sub_class_then_the_newest(spark):
    from depotlens.plans import quality

    items = table(spark, "item_master", [_item("A", class_1="c1", class_2="s1"), _item("B", class_1="c1", class_2="s2")])
    partners = table(spark, "partners", [dict(partner_id="P1", company=1, customer_no="C1", partner_name="x",
                                              channel="GT", key_account=False, created_at=T(2020, 1, 1))])
    notes = table(spark, "delivery_notes", [dict(
        note_line_id=i, note_no="N", order_no="O", customer_no="C1", warehouse="W", cost_center="CC",
        dispatched_at=T(2024, 3, 1), item_code=c, delivered=Dec("1"), created_at=T(2024, 3, 1))
        for i, c in enumerate("AB")])
    ledger = table(spark, "ledger_entries", [])
    quotas = table(spark, "warranty_quotas", [
        dict(id=1, class_code="C1", sub_class="", target=Dec("1"), created_at=T(2024, 1, 1)),
        dict(id=2, class_code="C1", sub_class=None, target=Dec("2"), created_at=T(2024, 2, 1)),
        dict(id=3, class_code="C1", sub_class="S1", target=Dec("3"), created_at=T(2023, 1, 1))])
    got = {r["item_code"]: r["quota_target"] for r in
           quality.warranty_summary(notes, ledger, items, partners, D(2024, 11, 15), quotas=quotas).collect()}
    assert got == {"A": Dec("3"), "B": Dec("2")}

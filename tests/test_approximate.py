"""Queries without an exact answer: the learned forecast against the plain
six-month mean on held-out months, and the approximate counts and quantiles
against exact values computed independently."""

import duckdb
import pytest

from depotlens.plans import forecasting, sales

from .compare import duckdb_result

ACTUALS = """
WITH a AS (SELECT upper(trim(item_code)) AS item_code, CAST(date_trunc('month', dispatched_at) AS DATE) AS m,
                  sum(delivered) AS u
           FROM (SELECT DISTINCT * FROM delivery_notes) GROUP BY 1, 2),
items AS (SELECT DISTINCT item_code FROM a WHERE m BETWEEN DATE '2023-10-01' AND DATE '2024-09-01'),
base AS (SELECT i.item_code,
                coalesce(sum(a.u) FILTER (WHERE a.m BETWEEN DATE '2024-04-01' AND DATE '2024-09-01'), 0) / 6.0 AS b
         FROM items i LEFT JOIN a USING (item_code) GROUP BY 1),
grid AS (SELECT item_code, CAST(t.m AS DATE) AS m FROM items,
         (VALUES (DATE '2024-10-01'), (DATE '2024-11-01'), (DATE '2024-12-01')) t(m))
SELECT g.item_code, g.m, coalesce(a.u, 0) AS actual, base.b AS baseline
FROM grid g LEFT JOIN a USING (item_code, m) JOIN base USING (item_code)
"""


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_forecast_beats_the_six_month_mean_on_held_out_months(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    pred = forecasting.run_monthly_demand_forecast(spark, folder).toPandas()
    truth = duckdb_result(folder, ACTUALS)
    con = duckdb.connect()
    con.register("pred", pred)
    con.register("truth", truth)
    n, matched, model_err, base_err, negative = con.execute("""
        SELECT count(*), count(p.forecast), sum(abs(p.forecast - t.actual)), sum(abs(t.baseline - t.actual)),
               count(*) FILTER (WHERE p.forecast < 0)
        FROM truth t LEFT JOIN pred p ON p.item_code = t.item_code AND p.month = t.m""").fetchone()
    assert len(pred) == n == matched
    assert negative == 0
    assert model_err <= 1.05 * base_err


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_approximate_distinct_customers_stay_within_tolerance(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    approx = sales.run_approx_distinct_customers_by_item(spark, folder).toPandas()
    exact = duckdb_result(folder, """
        SELECT upper(trim(item_code)) AS item_code, CAST(date_trunc('month', dispatched_at) AS DATE) AS month,
               count(DISTINCT upper(trim(customer_no))) AS exact
        FROM delivery_notes GROUP BY 1, 2""")
    exact["month"] = exact["month"].astype("datetime64[us]")
    approx["month"] = approx["month"].astype("datetime64[us]")
    merged = exact.merge(approx, on=["item_code", "month"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    err = (merged["customers"] - merged["exact"]).abs()
    allowed = (merged["exact"] * 0.05).where(merged["exact"] >= 20, 1)
    assert (err <= allowed).all()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_lag_quantiles_fall_between_neighbouring_exact_ranks(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = sales.run_dispatch_invoice_lag_quantiles(spark, folder).toPandas().set_index("cost_center")
    lags = duckdb_result(folder, """
        SELECT min(upper(trim(cost_center))) AS cost_center,
               date_diff('day', CAST(min(dispatched_at) AS DATE), max(invoice_date)) AS lag
        FROM delivery_notes GROUP BY upper(trim(note_no)) HAVING max(invoice_date) IS NOT NULL""")
    for cc, group in lags.groupby("cost_center"):
        values = sorted(group["lag"])
        n = len(values)
        assert got.loc[cc, "notes"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = values[max(0, min(n - 1, int((q - 0.01) * n)))]
            hi = values[max(0, min(n - 1, int((q + 0.01) * n + 0.999999)))]
            assert lo <= got.loc[cc, col] <= hi, (cc, col)

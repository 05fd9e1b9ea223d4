-- Safety stock, levels, reorder point, position, need and order date per item, run date 2024-11-15.
WITH a AS (
  SELECT upper(trim(item_code)) AS item_code,
         date_diff('month', DATE '2024-11-01', CAST(date_trunc('month', dispatched_at) AS DATE)) AS off,
         sum(delivered) AS actual
  FROM (SELECT DISTINCT * FROM delivery_notes) GROUP BY 1, 2),
f AS (
  SELECT upper(trim(item_code)) AS item_code, date_diff('month', DATE '2024-11-01', month) AS off,
         sum(coalesce(quantity, 0)) AS fc
  FROM (SELECT DISTINCT * FROM demand_forecasts) GROUP BY 1, 2),
m AS (
  SELECT coalesce(a.item_code, f.item_code) AS item_code, coalesce(a.off, f.off) AS off,
         CAST(round(coalesce(a.actual, 0)) AS BIGINT) AS a, CAST(round(coalesce(f.fc, 0)) AS BIGINT) AS f
  FROM a FULL JOIN f ON a.item_code = f.item_code AND a.off = f.off
  WHERE coalesce(a.off, f.off) BETWEEN -12 AND 2),
d AS (
  SELECT item_code,
         CAST(round(coalesce(sum(f) FILTER (WHERE off BETWEEN 0 AND 2), 0) / 90) AS BIGINT) AS daily,
         CAST(round(coalesce(sum(abs(f - a)) FILTER (WHERE off BETWEEN -12 AND -1), 0) / 12) AS BIGINT) AS mad,
         bool_or(a <> 0 OR f <> 0) AS active
  FROM m GROUP BY 1),
it AS (
  SELECT upper(trim(item_code)) AS item_code, discontinued, coalesce(make_days, 0) AS mk,
         coalesce(transit_days, 0) AS tr, coalesce(safety_factor, 0) AS factor
  FROM item_master WHERE item_group < 400),
oh AS (
  SELECT upper(trim(item_code)) AS item_code, sum(quantity) AS q
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE entry_type = 'N' AND subtype IN ('A', 'B', 'H') AND item_code IS NOT NULL AND quantity IS NOT NULL
    AND entry_date <= DATE '2024-11-15'
  GROUP BY 1),
road AS (
  SELECT upper(trim(item_code)) AS item_code, sum(ordered) AS q
  FROM order_lines
  WHERE order_kind = 'B' AND approved AND NOT closed AND (delivered IS NULL OR delivered = 0)
    AND due_date >= DATE '2024-11-01' AND due_date < DATE '2025-05-01'
  GROUP BY 1),
s AS (
  SELECT d.item_code, it.discontinued, CAST(it.mk + it.tr AS INT) AS lead_days, d.daily,
         CAST(round(CAST(d.mad AS DECIMAL(18,0)) * it.factor) AS BIGINT) AS safety, it.mk, it.tr,
         CAST(round(coalesce(oh.q, 0)) AS BIGINT) AS on_hand, CAST(round(coalesce(road.q, 0)) AS BIGINT) AS on_road
  FROM d JOIN it USING (item_code) LEFT JOIN oh USING (item_code) LEFT JOIN road USING (item_code)
  WHERE d.active),
t AS (SELECT *, daily * lead_days + safety AS rop, on_hand + on_road AS total FROM s)
SELECT item_code, lead_days, daily, safety, daily * tr AS min_level, daily * (mk + 2 * tr) AS max_level,
       rop, on_hand, on_road, total, total < rop AND NOT discontinued AS reorder, rop - total AS need,
       CASE WHEN daily = 0 THEN 0 ELSE CAST(round((total - rop) / daily) AS BIGINT) END AS days,
       CASE WHEN daily <> 0 AND abs((total - rop) / daily) <= 10000
            THEN DATE '2024-11-15' + CAST(round((total - rop) / daily) AS INT) END AS order_date
FROM t

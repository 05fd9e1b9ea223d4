-- Delivery service level per slice with a whole-percentage lateness rate, run on 2025-01-01.
WITH it AS (
  SELECT upper(trim(item_code)) AS item_code, industry_code, class_1,
         coalesce(CASE WHEN regexp_full_match(trim(unit_volume_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       THEN CAST(trim(unit_volume_text) AS DECIMAL(18,6)) END, 0) AS uv
  FROM item_master),
l AS (
  SELECT upper(trim(n.note_no)) AS note_no, it.industry_code, it.class_1, upper(trim(n.customer_no)) AS customer_no,
         n.delivered, n.price, it.uv, n.dispatched_at, n.invoice_date
  FROM (SELECT DISTINCT * FROM delivery_notes) n LEFT JOIN it ON upper(trim(n.item_code)) = it.item_code),
sl AS (
  SELECT note_no, industry_code, class_1, min(customer_no) AS customer_no,
         sum(delivered * coalesce(price, 0)) AS value, CAST(sum(delivered * coalesce(uv, 0)) AS DOUBLE) AS volume_m3,
         min(dispatched_at) AS dispatched_at, max(invoice_date) AS inv
  FROM l GROUP BY 1, 2, 3),
p AS (
  SELECT upper(trim(customer_no)) AS customer_no, arg_min(province, partner_id) AS province,
         arg_min(key_account, partner_id) AS key_account
  FROM partners WHERE customer_no IS NOT NULL GROUP BY 1),
x AS (
  SELECT sl.*, coalesce(p.key_account, false) AS ka,
         coalesce(upper(trim(p.province)) IN ('P01', 'P31', 'P48'), false) AS metro,
         CAST(trunc((epoch(CAST(coalesce(sl.inv, DATE '2025-01-01') AS TIMESTAMP)) - epoch(sl.dispatched_at)) / 86400) AS INT) AS elapsed
  FROM sl LEFT JOIN p USING (customer_no)),
y AS (
  SELECT *,
         CASE WHEN metro THEN CASE WHEN ka THEN 8 WHEN value >= 3000000 AND value < 5000000 THEN 3 ELSE 2 END
              ELSE CASE WHEN ka THEN 8 WHEN value >= 5000000 AND value < 30000000 THEN 6 ELSE 4 END END AS allowed,
         CASE WHEN metro THEN value < 3000000 ELSE value < 5000000 END AS exempt
  FROM x)
SELECT note_no, industry_code, class_1, customer_no, CAST(value AS DECIMAL(38,8)) AS value, volume_m3, dispatched_at,
       elapsed AS elapsed_days, allowed AS allowed_days, exempt OR elapsed <= allowed AS on_time,
       CASE WHEN exempt THEN 100.0 ELSE round(elapsed * 100 / allowed) END AS rate
FROM y

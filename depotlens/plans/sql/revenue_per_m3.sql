-- Monthly units, revenue, m3 and revenue per m3 by cost centre and item (parts and CC080 excluded).
WITH notes AS (SELECT DISTINCT * FROM delivery_notes),
items AS (
  SELECT upper(trim(item_code)) AS item_code, item_group,
         coalesce(CASE WHEN regexp_full_match(trim(unit_volume_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       THEN CAST(trim(unit_volume_text) AS DECIMAL(18,6)) END, 0) AS uv
  FROM item_master)
SELECT CAST(date_trunc('month', n.dispatched_at) AS DATE) AS month,
       upper(trim(n.cost_center)) AS cost_center, i.item_code,
       CAST(sum(n.delivered) AS DECIMAL(38,4)) AS units,
       CAST(sum(n.delivered * coalesce(n.price, 0)) AS DECIMAL(38,8)) AS revenue,
       CAST(sum(n.delivered * i.uv) AS DOUBLE) AS volume_m3,
       CASE WHEN sum(n.delivered * i.uv) = 0 THEN 0.0
            ELSE CAST(sum(n.delivered * coalesce(n.price, 0)) AS DOUBLE) / CAST(sum(n.delivered * i.uv) AS DOUBLE)
       END AS revenue_per_m3
FROM notes n JOIN items i ON upper(trim(n.item_code)) = i.item_code
WHERE i.item_group < 500 AND upper(trim(n.cost_center)) <> 'CC080'
GROUP BY 1, 2, 3

-- Opening, received, issued and closing stock on 2024-06-30 with open purchase and sales, stock items only.
WITH it AS (
  SELECT upper(trim(item_code)) AS item_code, trim(stock_account) AS stock_account
  FROM item_master WHERE item_type = 'S'),
mv AS (
  SELECT upper(trim(l.item_code)) AS item_code, upper(trim(l.warehouse)) AS warehouse, l.entry_date, l.quantity
  FROM (SELECT DISTINCT * FROM ledger_entries) l JOIN it ON upper(trim(l.item_code)) = it.item_code
  WHERE l.entry_type = 'N' AND l.subtype IN ('A', 'B', 'H') AND l.quantity IS NOT NULL
    AND trim(l.account) = it.stock_account AND l.entry_date <= DATE '2024-06-30'),
st AS (
  SELECT item_code, warehouse,
         coalesce(sum(quantity) FILTER (WHERE entry_date < DATE '2024-06-30'), 0) AS opening,
         coalesce(sum(quantity) FILTER (WHERE entry_date = DATE '2024-06-30' AND quantity > 0), 0) AS received,
         coalesce(-sum(quantity) FILTER (WHERE entry_date = DATE '2024-06-30' AND quantity < 0), 0) AS issued
  FROM mv GROUP BY 1, 2),
ol AS (
  SELECT upper(trim(item_code)) AS item_code, upper(trim(warehouse)) AS warehouse, order_kind, ordered,
         coalesce(delivered, 0) AS dlv,
         CASE WHEN pack_factor IS NULL OR pack_factor = 0 THEN 1 ELSE pack_factor END AS f
  FROM order_lines
  WHERE NOT closed AND upper(trim(item_code)) IN (SELECT item_code FROM it)),
oo AS (
  SELECT item_code, warehouse,
         coalesce(sum((ordered - dlv) * f) FILTER (WHERE order_kind = 'B' AND ordered > dlv), 0) AS open_purchase,
         coalesce(sum(ordered - dlv) FILTER (WHERE order_kind = 'V' AND round(ordered, 3) > round(dlv, 3)), 0) AS open_sales
  FROM ol GROUP BY 1, 2),
j AS (
  SELECT coalesce(st.item_code, oo.item_code) AS item_code, coalesce(st.warehouse, oo.warehouse) AS warehouse,
         coalesce(opening, 0) AS opening, coalesce(received, 0) AS received, coalesce(issued, 0) AS issued,
         coalesce(open_purchase, 0) AS open_purchase, coalesce(open_sales, 0) AS open_sales
  FROM st FULL JOIN oo ON st.item_code = oo.item_code AND st.warehouse IS NOT DISTINCT FROM oo.warehouse)
SELECT DATE '2024-06-30' AS data_date, item_code, warehouse,
       CAST(opening AS DECIMAL(38,4)) AS opening, CAST(received AS DECIMAL(38,4)) AS received,
       CAST(issued AS DECIMAL(38,4)) AS issued, CAST(opening + received - issued AS DECIMAL(38,4)) AS closing,
       CAST(open_purchase AS DECIMAL(38,4)) AS open_purchase, CAST(open_sales AS DECIMAL(38,4)) AS open_sales
FROM j
WHERE opening + received + issued + open_purchase + open_sales <> 0

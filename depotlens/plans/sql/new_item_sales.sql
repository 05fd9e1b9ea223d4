-- Sales of items first stocked in the year up to 2024-12-31, else their receipts at standard cost.
WITH ni AS (
  SELECT upper(trim(item_code)) AS item_code, industry_code, class_1, first_stock_date, standard_cost
  FROM item_master
  WHERE first_stock_date BETWEEN DATE '2024-12-31' - 365 AND DATE '2024-12-31'),
sold AS (
  SELECT ni.item_code, sum(n.delivered) AS units, sum(n.delivered * coalesce(n.price, 0)) AS amount
  FROM (SELECT DISTINCT * FROM delivery_notes) n JOIN ni ON upper(trim(n.item_code)) = ni.item_code
  WHERE CAST(n.dispatched_at AS DATE) >= ni.first_stock_date AND CAST(n.dispatched_at AS DATE) <= DATE '2024-12-31'
  GROUP BY ni.item_code),
rec AS (
  SELECT ni.item_code, sum(l.quantity) AS received
  FROM (SELECT DISTINCT * FROM ledger_entries) l JOIN ni ON upper(trim(l.item_code)) = ni.item_code
  WHERE l.subtype = 'A' AND l.entry_type = 'N' AND l.quantity > 0
    AND l.entry_date >= ni.first_stock_date AND l.entry_date <= DATE '2024-12-31'
  GROUP BY ni.item_code)
SELECT ni.item_code, ni.industry_code, ni.class_1, ni.first_stock_date,
       CASE WHEN sold.item_code IS NOT NULL THEN 'SALES' ELSE 'RECEIPT' END AS source,
       CAST(CASE WHEN sold.item_code IS NOT NULL THEN sold.units ELSE coalesce(rec.received, 0) END AS DECIMAL(38,4)) AS units,
       CAST(CASE WHEN sold.item_code IS NOT NULL THEN sold.amount
                 ELSE coalesce(rec.received, 0) * coalesce(ni.standard_cost, 0) END AS DECIMAL(38,8)) AS amount
FROM ni LEFT JOIN sold USING (item_code) LEFT JOIN rec USING (item_code)

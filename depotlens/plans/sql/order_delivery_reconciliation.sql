-- Delivered units by sales order against delivery notes, per order and item.
WITH o AS (
  SELECT upper(trim(order_no)) AS order_no, upper(trim(item_code)) AS item_code, sum(ordered) AS ordered,
         sum(coalesce(delivered, 0)) AS delivered
  FROM order_lines WHERE order_kind = 'V' GROUP BY 1, 2),
n AS (
  SELECT upper(trim(order_no)) AS order_no, upper(trim(item_code)) AS item_code, sum(delivered) AS delivered,
         coalesce(sum(delivered) FILTER (WHERE invoice_no IS NULL), 0) AS unbilled
  FROM (SELECT DISTINCT * FROM delivery_notes) GROUP BY 1, 2),
k AS (
  SELECT order_no, item_code FROM o UNION SELECT order_no, item_code FROM n)
SELECT k.order_no, k.item_code, CAST(coalesce(o.ordered, 0) AS DECIMAL(38,4)) AS ordered,
       CAST(coalesce(o.delivered, 0) AS DECIMAL(38,4)) AS order_delivered,
       CAST(coalesce(n.delivered, 0) AS DECIMAL(38,4)) AS note_delivered,
       CAST(coalesce(n.unbilled, 0) AS DECIMAL(38,4)) AS unbilled,
       CAST(coalesce(o.delivered, 0) - coalesce(n.delivered, 0) AS DECIMAL(38,4)) AS difference,
       CASE WHEN k.order_no NOT IN (SELECT order_no FROM o) THEN 'NO_ORDER'
            WHEN o.order_no IS NULL THEN 'NO_ITEM'
            WHEN o.delivered <> 0 AND n.order_no IS NULL THEN 'NO_NOTE'
            WHEN coalesce(o.delivered, 0) = coalesce(n.delivered, 0) THEN 'MATCH' ELSE 'DIFFERENT' END AS status
FROM k LEFT JOIN o ON o.order_no = k.order_no AND o.item_code = k.item_code
       LEFT JOIN n ON n.order_no = k.order_no AND n.item_code = k.item_code

-- Units and value delivered from 1 January to 2024-11-15 against the same span of 2023.
WITH n AS (
  SELECT upper(trim(item_code)) AS item_code, CAST(dispatched_at AS DATE) AS d, delivered,
         delivered * coalesce(price, 0) AS value
  FROM (SELECT DISTINCT * FROM delivery_notes))
SELECT item_code,
  CAST(coalesce(sum(delivered) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15'), 0) AS DECIMAL(38,4)) AS qty_ty,
  CAST(coalesce(sum(delivered) FILTER (WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-11-15'), 0) AS DECIMAL(38,4)) AS qty_ly,
  CAST(coalesce(sum(value) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15'), 0) AS DECIMAL(38,8)) AS value_ty,
  CAST(coalesce(sum(value) FILTER (WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-11-15'), 0) AS DECIMAL(38,8)) AS value_ly
FROM n
WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15' OR d BETWEEN DATE '2023-01-01' AND DATE '2023-11-15'
GROUP BY item_code

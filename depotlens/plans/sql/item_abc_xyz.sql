-- Items by revenue share (ABC) and steadiness of monthly demand (XYZ), November 2023 to October 2024.
WITH l AS (
  SELECT upper(trim(n.item_code)) AS item_code, date_trunc('month', n.dispatched_at) AS month,
         sum(n.delivered * coalesce(n.price, 0)) AS revenue, sum(n.delivered) AS units
  FROM (SELECT DISTINCT * FROM delivery_notes) n
  WHERE n.dispatched_at >= DATE '2023-11-01' AND n.dispatched_at < DATE '2024-11-01'
    AND upper(trim(n.item_code)) IN (SELECT upper(trim(item_code)) FROM item_master)
  GROUP BY 1, 2),
months AS (SELECT unnest(generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-10-01', INTERVAL 1 MONTH)) AS month),
grid AS (
  SELECT i.item_code, coalesce(l.units, 0) AS units
  FROM (SELECT DISTINCT item_code FROM l) i CROSS JOIN months m
  LEFT JOIN l ON l.item_code = i.item_code AND l.month = m.month),
spread AS (
  SELECT item_code, CASE WHEN avg(units) <> 0 THEN stddev_pop(units) / avg(units) END AS variation
  FROM grid GROUP BY 1),
i AS (SELECT item_code, sum(revenue) AS revenue, sum(units) AS units FROM l GROUP BY 1),
r AS (
  SELECT *, row_number() OVER w AS rank,
         CASE WHEN sum(revenue) OVER () = 0 THEN 0
              ELSE 100 * CAST(sum(revenue) OVER w - revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_before
  FROM i WINDOW w AS (ORDER BY revenue DESC, item_code ROWS UNBOUNDED PRECEDING))
SELECT r.item_code, CAST(r.revenue AS DECIMAL(38,8)) AS revenue, CAST(r.units AS DECIMAL(38,4)) AS units, r.rank,
       r.share_before, CASE WHEN share_before < 80 THEN 'A' WHEN share_before < 95 THEN 'B' ELSE 'C' END AS abc,
       s.variation, CASE WHEN s.variation <= 0.5 THEN 'X' WHEN s.variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM r JOIN spread s USING (item_code)

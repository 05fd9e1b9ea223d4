-- Days without stock and the longest shortage per item and warehouse in June 2024, day by day.
WITH l AS (
  SELECT upper(trim(l.item_code)) AS item_code, upper(trim(l.warehouse)) AS warehouse, l.entry_date, sum(l.quantity) AS q
  FROM (SELECT DISTINCT * FROM ledger_entries) l
  JOIN item_master i ON upper(trim(i.item_code)) = upper(trim(l.item_code)) AND NOT i.discontinued
  WHERE l.entry_type = 'N' AND l.subtype IN ('A', 'B', 'H') AND l.quantity IS NOT NULL
    AND l.entry_date < DATE '2024-07-01'
  GROUP BY 1, 2, 3),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
stock AS (
  SELECT l.item_code, l.warehouse, d.day, sum(l.q) AS stock
  FROM days d JOIN l ON l.entry_date <= d.day GROUP BY 1, 2, 3),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY item_code, warehouse, stock <= 0 ORDER BY day) AS INT) AS run
  FROM stock),
lengths AS (
  SELECT item_code, warehouse, run, count(*) AS n FROM runs WHERE stock <= 0 GROUP BY 1, 2, 3),
longest AS (SELECT item_code, warehouse, max(n) AS n FROM lengths GROUP BY 1, 2)
SELECT s.item_code, s.warehouse, count(*) AS days, count(*) FILTER (WHERE s.stock <= 0) AS out_days,
       coalesce(max(longest.n), 0) AS longest_out, CAST(min(s.stock) AS DECIMAL(38,4)) AS lowest,
       CAST(arg_max(s.stock, s.day) AS DECIMAL(38,4)) AS closing
FROM stock s LEFT JOIN longest ON longest.item_code = s.item_code AND longest.warehouse IS NOT DISTINCT FROM s.warehouse
GROUP BY 1, 2

-- Average day-end stock in June 2024 per warehouse and industry, stacked with current capacity.
WITH it AS (
  SELECT upper(trim(item_code)) AS item_code, industry_code,
         coalesce(CASE WHEN regexp_full_match(trim(unit_volume_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       THEN CAST(trim(unit_volume_text) AS DECIMAL(18,6)) END, 0) AS uv
  FROM item_master),
mv AS (
  SELECT upper(trim(l.warehouse)) AS warehouse, it.industry_code, l.entry_date, l.quantity,
         l.quantity * coalesce(it.uv, 0) AS m3
  FROM (SELECT DISTINCT * FROM ledger_entries) l LEFT JOIN it ON upper(trim(l.item_code)) = it.item_code
  WHERE l.entry_type = 'N' AND l.subtype IN ('A', 'B', 'H') AND l.item_code IS NOT NULL
    AND l.quantity IS NOT NULL AND l.entry_date <= DATE '2024-06-30'),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
keys AS (SELECT DISTINCT warehouse, industry_code FROM mv),
daily AS (
  SELECT k.warehouse, k.industry_code, days.d,
         (SELECT coalesce(sum(quantity), 0) FROM mv WHERE mv.warehouse IS NOT DISTINCT FROM k.warehouse
            AND mv.industry_code IS NOT DISTINCT FROM k.industry_code AND mv.entry_date <= days.d) AS q,
         (SELECT coalesce(sum(m3), 0) FROM mv WHERE mv.warehouse IS NOT DISTINCT FROM k.warehouse
            AND mv.industry_code IS NOT DISTINCT FROM k.industry_code AND mv.entry_date <= days.d) AS v
  FROM keys k CROSS JOIN days),
latest AS (
  SELECT upper(trim(warehouse)) AS warehouse, region,
         row_number() OVER (PARTITION BY upper(trim(warehouse)) ORDER BY from_date DESC, config_id DESC) AS rn
  FROM warehouse_configs),
chosen AS (
  SELECT upper(trim(warehouse)) AS warehouse, max_volume,
         row_number() OVER (PARTITION BY upper(trim(warehouse))
                            ORDER BY active DESC, from_date DESC, config_id DESC) AS rn
  FROM warehouse_configs)
SELECT 'STOCK' AS set_name, l.region, d.warehouse, d.industry_code,
       avg(CAST(q AS DOUBLE)) AS avg_quantity, avg(CAST(v AS DOUBLE)) AS avg_volume_m3,
       CAST(NULL AS DECIMAL(38,4)) AS capacity_m3
FROM daily d LEFT JOIN latest l ON l.warehouse = d.warehouse AND l.rn = 1
GROUP BY l.region, d.warehouse, d.industry_code
UNION ALL
SELECT 'CAPACITY', l.region, c.warehouse, NULL, NULL, NULL, CAST(coalesce(c.max_volume, 0) AS DECIMAL(38,4))
FROM chosen c JOIN latest l ON l.warehouse = c.warehouse AND l.rn = 1
WHERE c.rn = 1

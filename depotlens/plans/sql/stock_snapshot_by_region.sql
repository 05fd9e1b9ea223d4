-- Stock on 2024-11-15 per item split by region and warehouse type, warehouses resolved by code or legacy code.
WITH s AS (
  SELECT upper(trim(item_code)) AS item_code, upper(trim(warehouse)) AS warehouse, sum(quantity) AS qty
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE entry_type = 'N' AND subtype IN ('A', 'B', 'H') AND item_code IS NOT NULL AND quantity IS NOT NULL
    AND entry_date <= DATE '2024-11-15'
  GROUP BY 1, 2),
wh AS (
  SELECT * FROM (
    SELECT upper(trim(warehouse)) AS code, upper(trim(old_code)) AS old_code, region, warehouse_type,
           row_number() OVER (PARTITION BY upper(trim(warehouse)) ORDER BY from_date DESC, config_id DESC) AS rn
    FROM warehouse_configs) WHERE rn = 1),
r AS (
  SELECT s.item_code, s.qty, coalesce(a.region, b.region) AS region,
         coalesce(a.warehouse_type, b.warehouse_type) AS wtype, coalesce(a.code, b.code) AS code
  FROM s LEFT JOIN wh a ON a.code = s.warehouse
         LEFT JOIN (SELECT upper(trim(old_code)) AS old_code, min(upper(trim(warehouse))) AS code
                    FROM warehouse_configs WHERE old_code IS NOT NULL GROUP BY 1) o
           ON o.old_code = s.warehouse AND a.code IS NULL
         LEFT JOIN wh b ON b.code = o.code)
SELECT item_code,
  CAST(coalesce(sum(qty) FILTER (WHERE wtype = 'MAIN' AND region = 'MB'), 0) AS DECIMAL(38,4)) AS main_mb,
  CAST(coalesce(sum(qty) FILTER (WHERE wtype = 'MAIN' AND region = 'MT'), 0) AS DECIMAL(38,4)) AS main_mt,
  CAST(coalesce(sum(qty) FILTER (WHERE wtype = 'MAIN' AND region = 'MN'), 0) AS DECIMAL(38,4)) AS main_mn,
  CAST(coalesce(sum(qty) FILTER (WHERE wtype = 'REWORK'), 0) AS DECIMAL(38,4)) AS rework,
  CAST(coalesce(sum(qty) FILTER (WHERE wtype = 'ECOM'), 0) AS DECIMAL(38,4)) AS ecom,
  CAST(coalesce(sum(qty) FILTER (WHERE wtype = 'TRANSIT'), 0) AS DECIMAL(38,4)) AS transit,
  CAST(coalesce(sum(qty) FILTER (WHERE wtype = 'MAIN' AND region IN ('MB', 'MT', 'MN')), 0) AS DECIMAL(38,4)) AS on_hand
FROM r WHERE code IS NOT NULL
GROUP BY item_code

-- Stock on hand at 2024-11-15 aged first-in first-out from ledger receipts, per item x warehouse type x region.
WITH it AS (
  SELECT upper(trim(item_code)) AS item_code, item_name, industry_code, standard_cost, main_supplier,
         coalesce(class_manager, industry_code) AS class_owner
  FROM item_master WHERE item_group < 400),
mv AS (
  SELECT upper(trim(item_code)) AS item_code, upper(trim(warehouse)) AS warehouse, entry_date, quantity
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE entry_type = 'N' AND subtype IN ('A', 'B', 'H') AND item_code IS NOT NULL AND quantity IS NOT NULL
    AND entry_date <= DATE '2024-11-15'),
oh AS (SELECT item_code, warehouse, sum(quantity) AS on_hand FROM mv GROUP BY 1, 2 HAVING sum(quantity) > 0),
rc AS (SELECT item_code, warehouse, entry_date, sum(quantity) AS received FROM mv WHERE quantity > 0 GROUP BY 1, 2, 3),
layers AS (
  SELECT rc.item_code, rc.warehouse, DATE '2024-11-15' - rc.entry_date AS age,
         least(rc.received, greatest(oh.on_hand - coalesce(sum(rc.received) OVER (
               PARTITION BY rc.item_code, rc.warehouse ORDER BY rc.entry_date DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)) AS kept
  FROM rc JOIN oh ON oh.item_code = rc.item_code AND oh.warehouse IS NOT DISTINCT FROM rc.warehouse),
older AS (
  SELECT oh.item_code, oh.warehouse, 10000 AS age, oh.on_hand - coalesce(sum(l.kept), 0) AS kept
  FROM oh LEFT JOIN layers l ON l.item_code = oh.item_code AND l.warehouse IS NOT DISTINCT FROM oh.warehouse
  GROUP BY oh.item_code, oh.warehouse, oh.on_hand),
aged AS (SELECT * FROM layers WHERE kept > 0 UNION ALL SELECT * FROM older WHERE kept > 0),
wh AS (
  SELECT code, region, warehouse_type FROM (
    SELECT upper(trim(warehouse)) AS code, region, warehouse_type,
           row_number() OVER (PARTITION BY upper(trim(warehouse)) ORDER BY from_date DESC, config_id DESC) AS rn
    FROM warehouse_configs) WHERE rn = 1),
olds AS (SELECT upper(trim(old_code)) AS old_code, min(upper(trim(warehouse))) AS code
         FROM warehouse_configs WHERE old_code IS NOT NULL GROUP BY 1),
res AS (
  SELECT a.item_code, a.age, a.kept, coalesce(w.code, o.code) AS wh
  FROM aged a LEFT JOIN wh w ON w.code = a.warehouse LEFT JOIN olds o ON o.old_code = a.warehouse)
SELECT DATE '2024-11-15' AS snapshot_date, it.item_code, it.item_name, it.industry_code, w.warehouse_type, w.region,
       CAST(coalesce(sum(kept) FILTER (WHERE age BETWEEN 0 AND 30), 0) AS DECIMAL(38,4)) AS age_0_30,
       CAST(coalesce(sum(kept) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(38,4)) AS age_31_60,
       CAST(coalesce(sum(kept) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(38,4)) AS age_61_90,
       CAST(coalesce(sum(kept) FILTER (WHERE age BETWEEN 91 AND 180), 0) AS DECIMAL(38,4)) AS age_91_180,
       CAST(coalesce(sum(kept) FILTER (WHERE age BETWEEN 181 AND 365), 0) AS DECIMAL(38,4)) AS age_181_365,
       CAST(coalesce(sum(kept) FILTER (WHERE age >= 366), 0) AS DECIMAL(38,4)) AS age_over_365,
       CAST(sum(kept) AS DECIMAL(38,4)) AS quantity,
       CAST(sum(kept) * coalesce(it.standard_cost, 0) AS DECIMAL(38,4)) AS value,
       it.main_supplier AS supplier, it.class_owner
FROM res LEFT JOIN wh w ON w.code = res.wh JOIN it ON it.item_code = res.item_code
GROUP BY it.item_code, it.item_name, it.industry_code, w.warehouse_type, w.region, it.main_supplier, it.class_owner,
         it.standard_cost

-- Stock on 2024-06-30 per company and warehouse: item detail (groups up to 350) and class summaries.
WITH it AS (
  SELECT upper(trim(item_code)) AS item_code, item_group, class_1,
         coalesce(CASE WHEN regexp_full_match(trim(unit_volume_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                       THEN CAST(trim(unit_volume_text) AS DECIMAL(18,6)) END, 0) AS uv
  FROM item_master),
per_item AS (
  SELECT l.company, upper(trim(l.warehouse)) AS warehouse, it.item_code, it.item_group, it.class_1, it.uv,
         sum(l.quantity) AS quantity
  FROM (SELECT DISTINCT * FROM ledger_entries) l JOIN it ON upper(trim(l.item_code)) = it.item_code
  WHERE l.entry_type = 'N' AND l.subtype IN ('A', 'B', 'H') AND l.quantity IS NOT NULL
    AND l.entry_date <= DATE '2024-06-30'
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT DATE '2024-06-30' AS snapshot_date, 'DETAIL' AS view, company, warehouse, item_code AS class_key,
       CAST(quantity AS DECIMAL(38,4)) AS quantity, CAST(quantity * uv AS DOUBLE) AS volume_m3
FROM per_item WHERE item_group <= 350
UNION ALL
SELECT DATE '2024-06-30', 'CLASS', company, warehouse, coalesce(upper(trim(class_1)), 'BY_DAY'),
       CAST(sum(quantity) AS DECIMAL(38,4)), CAST(sum(round(quantity * uv, 0)) AS DOUBLE)
FROM per_item GROUP BY company, warehouse, coalesce(upper(trim(class_1)), 'BY_DAY')

-- Each warehouse value on ledger lines resolved by current code, else by legacy code.
WITH v AS (
  SELECT upper(trim(warehouse)) AS warehouse, count(DISTINCT entry_id) AS lines
  FROM ledger_entries WHERE warehouse IS NOT NULL GROUP BY 1),
codes AS (SELECT DISTINCT upper(trim(warehouse)) AS code FROM warehouse_configs),
olds AS (SELECT upper(trim(old_code)) AS old_code, min(upper(trim(warehouse))) AS code
         FROM warehouse_configs WHERE old_code IS NOT NULL GROUP BY 1)
SELECT v.warehouse, coalesce(codes.code, olds.code) AS warehouse_code,
       CASE WHEN codes.code IS NOT NULL THEN 'CODE' WHEN olds.code IS NOT NULL THEN 'OLD_CODE' END AS matched_by,
       v.lines
FROM v LEFT JOIN codes ON codes.code = v.warehouse LEFT JOIN olds ON olds.old_code = v.warehouse

-- Per warehouse, the active capacity version in force on 2024-06-30.
SELECT warehouse, config_id, from_date, max_volume, volume FROM (
  SELECT upper(trim(warehouse)) AS warehouse, config_id, from_date, max_volume, volume,
         row_number() OVER (PARTITION BY upper(trim(warehouse)) ORDER BY from_date DESC, config_id DESC) AS rn
  FROM warehouse_configs WHERE active AND from_date <= DATE '2024-06-30')
WHERE rn = 1

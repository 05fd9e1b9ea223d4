-- Active capacity versions of company 1; a missing volume reads as zero.
SELECT config_id, upper(trim(warehouse)) AS warehouse, trim(warehouse_name) AS warehouse_name, from_date,
       area, max_volume, CAST(coalesce(volume, 0) AS DECIMAL(18,4)) AS volume
FROM warehouse_configs WHERE active AND company = 1

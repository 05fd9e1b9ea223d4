-- Item master with trimmed upper-case codes, parsed unit volume and its parse status.
SELECT upper(trim(item_code)) AS item_code, trim(item_name) AS item_name,
       CASE WHEN regexp_full_match(trim(unit_volume_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(trim(unit_volume_text) AS DECIMAL(18,6)) END AS unit_volume,
       CASE WHEN regexp_full_match(trim(unit_volume_text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'OK'
            WHEN unit_volume_text IS NULL OR trim(unit_volume_text) = '' THEN 'BLANK'
            ELSE 'INVALID' END AS volume_status
FROM item_master

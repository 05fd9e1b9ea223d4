-- Stocked item types with status, lead time, delivery days and order size.
SELECT upper(trim(item_code)) AS item_code, item_name, item_group, industry_code, class_1, class_2, class_3,
       CASE WHEN discontinued THEN 'OFF' ELSE 'ON' END AS status,
       make_days + transit_days AS lead_days,
       CASE WHEN origin IS NULL THEN 0 WHEN upper(trim(origin)) = 'VN' THEN 5 ELSE 20 END AS delivery_days,
       moq
FROM item_master WHERE item_type NOT IN ('P', 'B', 'N')

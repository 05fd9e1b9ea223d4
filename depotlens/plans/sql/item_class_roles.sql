-- The three class columns as rows, one per item and level, nulls kept.
SELECT upper(trim(item_code)) AS item_code, 1 AS level, class_1 AS class_code FROM item_master
UNION ALL SELECT upper(trim(item_code)), 2, class_2 FROM item_master
UNION ALL SELECT upper(trim(item_code)), 3, class_3 FROM item_master

-- Every stock line with the active warehouse capacity version in force on its entry date.
WITH l AS (
  SELECT DISTINCT entry_id, entry_date, upper(trim(warehouse)) AS warehouse
  FROM ledger_entries
  WHERE entry_type = 'N' AND subtype IN ('A', 'B', 'H') AND warehouse IS NOT NULL),
c AS (SELECT upper(trim(warehouse)) AS warehouse, from_date, config_id, max_volume
      FROM warehouse_configs WHERE active),
m AS (
  SELECT l.entry_id, c.config_id, c.max_volume,
         row_number() OVER (PARTITION BY l.entry_id ORDER BY c.from_date DESC, c.config_id DESC) AS rn
  FROM l JOIN c ON c.warehouse = l.warehouse AND c.from_date <= l.entry_date)
SELECT l.entry_id, l.entry_date, l.warehouse, m.config_id, m.max_volume
FROM l LEFT JOIN m ON m.entry_id = l.entry_id AND m.rn = 1

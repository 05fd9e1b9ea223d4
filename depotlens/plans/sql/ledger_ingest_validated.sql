-- Accepted ledger rows: normalised, de-duplicated, stock lines with known item, quantity and sign.
WITH n AS (
  SELECT DISTINCT entry_id, company, entry_date, nullif(trim(account), '') AS account,
         nullif(trim(entry_type), '') AS entry_type, nullif(trim(subtype), '') AS subtype,
         nullif(upper(trim(item_code)), '') AS item_code, nullif(upper(trim(warehouse)), '') AS warehouse,
         quantity, amount, nullif(upper(trim(customer_no)), '') AS customer_no,
         nullif(upper(trim(cost_center)), '') AS cost_center, nullif(upper(trim(cost_unit)), '') AS cost_unit,
         nullif(trim(document), '') AS document, nullif(trim(sub_document), '') AS sub_document,
         nullif(trim(transfer_no), '') AS transfer_no, nullif(trim(budget_version), '') AS budget_version,
         reminder_count, created_at
  FROM ledger_entries)
SELECT * FROM n
WHERE NOT (subtype IN ('A', 'B', 'H') AND (
        item_code IS NULL OR quantity IS NULL
        OR item_code NOT IN (SELECT upper(trim(item_code)) FROM item_master)
        OR (subtype IN ('A', 'H') AND quantity < 0) OR (subtype = 'B' AND quantity > 0)))

-- Ledger rows present more than once, compared on all columns, with their number of copies.
SELECT entry_id, count(*) AS copies
FROM ledger_entries
GROUP BY entry_id, company, entry_date, account, entry_type, subtype, item_code, warehouse, quantity, amount,
         customer_no, cost_center, cost_unit, document, sub_document, transfer_no, budget_version,
         reminder_count, created_at
HAVING count(*) > 1

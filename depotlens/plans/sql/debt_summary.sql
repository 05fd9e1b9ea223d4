-- Receivable balance and last posting per company, customer and cost centre (full run).
WITH r AS (
  SELECT company, upper(trim(customer_no)) AS customer_no, upper(trim(cost_center)) AS cost_center,
         entry_date, amount
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE trim(account) LIKE '131%' AND customer_no IS NOT NULL AND budget_version IS NULL
    AND subtype <> 'R' AND (reminder_count IS NULL OR reminder_count <= 10)
    AND document IS NOT NULL AND trim(document) <> ''
    AND cost_center IS NOT NULL AND trim(cost_center) <> ''
    AND NOT (company = 1 AND upper(trim(customer_no)) = 'C000002')),
names AS (
  SELECT upper(trim(customer_no)) AS customer_no, arg_min(partner_name, partner_id) AS customer_name
  FROM partners WHERE customer_no IS NOT NULL GROUP BY 1)
SELECT r.company, r.customer_no, r.cost_center, names.customer_name,
       CAST(sum(r.amount) AS DECIMAL(38,4)) AS balance, max(r.entry_date) AS last_posting
FROM r LEFT JOIN names USING (customer_no)
GROUP BY r.company, r.customer_no, r.cost_center, names.customer_name
HAVING NOT (r.company = 2 AND sum(r.amount) = 0)

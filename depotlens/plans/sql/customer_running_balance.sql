-- Daily receivable movement and running balance per customer.
WITH r AS (
  SELECT upper(trim(customer_no)) AS customer_no, entry_date, amount
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE trim(account) LIKE '131%' AND customer_no IS NOT NULL AND budget_version IS NULL),
d AS (SELECT customer_no, entry_date, sum(amount) AS movement, count(*) AS lines FROM r GROUP BY 1, 2)
SELECT customer_no, entry_date, CAST(movement AS DECIMAL(38,4)) AS movement,
       CAST(sum(movement) OVER (PARTITION BY customer_no ORDER BY entry_date) AS DECIMAL(38,4)) AS balance,
       lines
FROM d

-- Open receivables by age on 2024-12-31, after payments settle the oldest debts first.
WITH r AS (
  SELECT company, upper(trim(customer_no)) AS customer_no, upper(trim(cost_center)) AS cost_center,
         entry_date, amount
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE trim(account) LIKE '131%' AND customer_no IS NOT NULL AND budget_version IS NULL
    AND subtype <> 'R' AND (reminder_count IS NULL OR reminder_count <= 10)
    AND document IS NOT NULL AND trim(document) <> ''
    AND cost_center IS NOT NULL AND trim(cost_center) <> ''
    AND entry_date <= DATE '2024-12-31'
    AND NOT (company = 1 AND upper(trim(customer_no)) = 'C000002')),
c AS (
  SELECT company, customer_no, sum(amount) AS balance, coalesce(-sum(amount) FILTER (WHERE amount < 0), 0) AS paid
  FROM r GROUP BY 1, 2),
d AS (
  SELECT company, customer_no, entry_date, amount,
         sum(amount) OVER (PARTITION BY company, customer_no ORDER BY entry_date, amount
                           ROWS UNBOUNDED PRECEDING) AS upto
  FROM r WHERE amount > 0),
o AS (
  SELECT d.company, d.customer_no, d.entry_date, DATE '2024-12-31' - d.entry_date AS age,
         greatest(0, least(d.amount, d.upto - c.paid)) AS q
  FROM d JOIN c ON c.company = d.company AND c.customer_no = d.customer_no),
b AS (
  SELECT company, customer_no, sum(q) FILTER (WHERE age <= 30) AS a, sum(q) FILTER (WHERE age BETWEEN 31 AND 60) AS b,
         sum(q) FILTER (WHERE age BETWEEN 61 AND 90) AS c, sum(q) FILTER (WHERE age BETWEEN 91 AND 180) AS d,
         sum(q) FILTER (WHERE age > 180) AS e, min(entry_date) FILTER (WHERE q > 0) AS oldest
  FROM o GROUP BY 1, 2)
SELECT c.company, c.customer_no, CAST(c.balance AS DECIMAL(38,4)) AS balance,
       CAST(coalesce(b.a, 0) AS DECIMAL(38,4)) AS open_30, CAST(coalesce(b.b, 0) AS DECIMAL(38,4)) AS open_60,
       CAST(coalesce(b.c, 0) AS DECIMAL(38,4)) AS open_90, CAST(coalesce(b.d, 0) AS DECIMAL(38,4)) AS open_180,
       CAST(coalesce(b.e, 0) AS DECIMAL(38,4)) AS open_over, CAST(least(c.balance, 0) AS DECIMAL(38,4)) AS unapplied,
       b.oldest AS oldest_open
FROM c LEFT JOIN b ON b.company = c.company AND b.customer_no = c.customer_no

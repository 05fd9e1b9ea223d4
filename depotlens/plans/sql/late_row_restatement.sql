-- Business dates with rows that arrived after their daily load (created on or after the next day).
SELECT entry_date, count(*) AS late_rows, CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,4)) AS late_quantity,
       CAST(sum(amount) AS DECIMAL(38,4)) AS late_amount, max(created_at) AS last_arrival
FROM (SELECT DISTINCT * FROM ledger_entries)
WHERE created_at >= CAST(entry_date + 1 AS TIMESTAMP)
GROUP BY entry_date

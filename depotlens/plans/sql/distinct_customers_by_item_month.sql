-- Exact distinct customers and delivery notes per item and month.
SELECT upper(trim(item_code)) AS item_code, CAST(date_trunc('month', dispatched_at) AS DATE) AS month,
       count(DISTINCT upper(trim(customer_no))) AS customers, count(DISTINCT upper(trim(note_no))) AS notes
FROM delivery_notes
GROUP BY 1, 2

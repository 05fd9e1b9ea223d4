-- Open quantity, open lines and earliest due date per item, warehouse and kind over approved unclosed lines.
SELECT upper(trim(item_code)) AS item_code, upper(trim(warehouse)) AS warehouse, order_kind,
       CAST(sum((ordered - coalesce(delivered, 0)) *
                CASE WHEN order_kind = 'B' AND pack_factor IS NOT NULL AND pack_factor <> 0 THEN pack_factor ELSE 1 END)
            AS DECIMAL(38,4)) AS open_qty,
       count(*) AS open_lines, min(due_date) AS earliest_due
FROM order_lines
WHERE approved AND NOT closed AND ordered > coalesce(delivered, 0)
GROUP BY 1, 2, 3

-- Monthly task KPIs per performer, division CC001 left out.
WITH t AS (SELECT * FROM tasks WHERE active AND performer IS NOT NULL AND end_date IS NOT NULL),
d AS (
  SELECT performer, division FROM (
    SELECT performer, trim(manager_cost_center) AS division,
           row_number() OVER (PARTITION BY performer ORDER BY created_at DESC, task_id DESC) AS rn FROM t)
  WHERE rn = 1),
k AS (
  SELECT performer, CAST(date_trunc('month', end_date) AS DATE) AS month, count(*) AS total_tasks,
         count(*) FILTER (WHERE status = 'Done') AS completed_tasks,
         count(*) FILTER (WHERE status = 'Done' AND completed_date > end_date) AS late_tasks
  FROM t GROUP BY 1, 2)
SELECT k.performer, d.division, k.month, k.total_tasks, k.completed_tasks, k.late_tasks,
       CAST(round((k.completed_tasks - k.late_tasks) * 100.0 / k.total_tasks, 2) AS DECIMAL(9,2)) AS kpi_percent
FROM k LEFT JOIN d USING (performer)
WHERE d.division IS NULL OR d.division <> 'CC001'

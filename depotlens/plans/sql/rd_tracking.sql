-- Schedule efficiency and repeated deadline changes per development request and department.
WITH t AS (
  SELECT *, upper(trim(task_id)) AS id, upper(trim(parent_id)) AS parent, upper(trim(process_id)) AS process
  FROM tasks WHERE active),
r AS (SELECT *, upper(trim(request_id)) AS id FROM work_requests WHERE workflow = 'RD_REQUEST'),
linked AS (SELECT r.id AS request, t.id FROM t JOIN r ON t.process = r.id),
covered AS (
  SELECT * FROM linked UNION SELECT linked.request, t.id FROM t JOIN linked ON t.parent = linked.id),
d AS (
  SELECT upper(trim(task_id)) AS id, count(*) AS n, arg_min(to_date, (created_at, deadline_id)) AS first_due,
         arg_max(to_date, (created_at, deadline_id)) AS last_due
  FROM task_deadlines WHERE authorised GROUP BY 1),
x AS (
  SELECT c.request, coalesce(trim(u.cost_center), trim(t.manager_cost_center)) AS department, t.completed_date, d.n,
         d.last_due - d.first_due AS moved, coalesce(d.first_due, t.end_date) AS due,
         coalesce(coalesce(d.first_due, t.end_date) - t.start_date, 0) AS days
  FROM covered c JOIN t ON t.id = c.id LEFT JOIN d ON d.id = c.id LEFT JOIN users u ON u.user_name = t.performer),
g AS (
  SELECT request, department, count(*) AS tasks, sum(CASE WHEN days = 0 THEN 1 ELSE days END) AS planned_days,
         sum(CASE WHEN completed_date IS NOT NULL THEN greatest(coalesce(completed_date - due, 0), 0)
                  WHEN days = 0 THEN 1 ELSE days END) AS overrun_days,
         coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS deadline_changes,
         coalesce(sum(moved) FILTER (WHERE n >= 2), 0) AS days_moved
  FROM x GROUP BY 1, 2)
SELECT r.request_id, r.request_no, g.department, g.tasks, g.planned_days, g.overrun_days,
       abs(1 - round(CASE WHEN g.planned_days + g.overrun_days = 0 THEN 0
                          ELSE g.overrun_days / (g.planned_days + g.overrun_days) END, 2)) * 100 AS efficiency,
       g.deadline_changes, g.days_moved
FROM g JOIN r ON r.id = g.request

-- Tasks and subtasks of development requests with inherited due date and day counts, run 2024-12-31.
WITH RECURSIVE ids AS (SELECT DISTINCT upper(trim(task_id)) AS id FROM tasks),
nodes AS (
  SELECT t.*, upper(trim(t.task_id)) AS id,
         CASE WHEN upper(trim(t.parent_id)) IN (SELECT id FROM ids) THEN upper(trim(t.parent_id)) END AS par
  FROM tasks t),
seeds AS (
  SELECT upper(trim(w.request_id)) AS req, n.id, n.end_date AS seed_end FROM nodes n
  JOIN work_requests w ON upper(trim(n.process_id)) = upper(trim(w.request_id)) AND w.workflow = 'RD_REQUEST'),
walk(req, id, depth, seed_end) AS (
  SELECT req, id, 0, seed_end FROM seeds
  UNION
  SELECT w.req, n.id, w.depth + 1, w.seed_end FROM walk w JOIN nodes n ON n.par = w.id
  WHERE w.depth < (SELECT count(*) FROM nodes)),
best AS (SELECT req, id, min(depth) AS depth FROM walk GROUP BY 1, 2),
pick AS (
  SELECT b.req, b.id, b.depth, min(w.seed_end) AS seed_end
  FROM best b JOIN walk w ON w.req = b.req AND w.id = b.id AND w.depth = b.depth GROUP BY 1, 2, 3)
SELECT r.request_no, n.task_id, CAST(p.depth AS INT) AS depth, n.status,
       coalesce(n.end_date, p.seed_end) AS due_date,
       CAST(coalesce(n.end_date, p.seed_end) - n.start_date AS INT) AS planned_days,
       CAST(CASE WHEN n.status = 'Done' THEN n.completed_date - n.start_date
                 ELSE DATE '2024-12-31' - n.start_date END AS INT) AS elapsed_days,
       CAST(CASE WHEN n.status = 'Done' THEN n.completed_date - n.start_date ELSE 0 END AS INT) AS actual_days
FROM pick p JOIN nodes n ON n.id = p.id
JOIN work_requests r ON upper(trim(r.request_id)) = p.req AND r.workflow = 'RD_REQUEST'

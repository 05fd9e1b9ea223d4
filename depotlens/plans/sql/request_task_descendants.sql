-- All tasks below each task linked to a work request, at their smallest depth.
WITH RECURSIVE ids AS (SELECT DISTINCT upper(trim(task_id)) AS id FROM tasks),
nodes AS (
  SELECT t.*, upper(trim(t.task_id)) AS id,
         CASE WHEN upper(trim(t.parent_id)) IN (SELECT id FROM ids) THEN upper(trim(t.parent_id)) END AS par
  FROM tasks t),
seeds AS (
  SELECT upper(trim(w.request_id)) AS req, n.id FROM nodes n
  JOIN work_requests w ON upper(trim(n.process_id)) = upper(trim(w.request_id))),
walk(req, id, depth) AS (
  SELECT req, id, 0 FROM seeds
  UNION
  SELECT w.req, n.id, w.depth + 1 FROM walk w JOIN nodes n ON n.par = w.id
  WHERE w.depth < (SELECT count(*) FROM nodes))
SELECT w.req AS request_id, r.workflow, n.task_id, CAST(min(w.depth) AS INT) AS depth
FROM walk w JOIN nodes n ON n.id = w.id JOIN work_requests r ON upper(trim(r.request_id)) = w.req
GROUP BY w.req, r.workflow, n.task_id

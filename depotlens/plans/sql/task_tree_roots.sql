-- Every task with the root of its tree and its depth; null when the chain enters a cycle.
WITH RECURSIVE ids AS (SELECT DISTINCT upper(trim(task_id)) AS id FROM tasks),
nodes AS (
  SELECT t.*, upper(trim(t.task_id)) AS id,
         CASE WHEN upper(trim(t.parent_id)) IN (SELECT id FROM ids) THEN upper(trim(t.parent_id)) END AS par
  FROM tasks t),
walk(root, id, depth) AS (
  SELECT id, id, 0 FROM nodes WHERE par IS NULL
  UNION ALL
  SELECT w.root, n.id, w.depth + 1 FROM walk w JOIN nodes n ON n.par = w.id)
SELECT n.task_id, r.task_id AS root_id, CAST(w.depth AS INT) AS depth
FROM nodes n LEFT JOIN walk w ON w.id = n.id LEFT JOIN nodes r ON r.id = w.root

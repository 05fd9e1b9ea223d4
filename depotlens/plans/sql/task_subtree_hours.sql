-- Size and total hours of each task's subtree, for tasks not on a cycle.
WITH RECURSIVE ids AS (SELECT DISTINCT upper(trim(task_id)) AS id FROM tasks),
nodes AS (
  SELECT t.*, upper(trim(t.task_id)) AS id,
         CASE WHEN upper(trim(t.parent_id)) IN (SELECT id FROM ids) THEN upper(trim(t.parent_id)) END AS par
  FROM tasks t),
up(start, cur, steps) AS (
  SELECT id, par, 1 FROM nodes WHERE par IS NOT NULL
  UNION ALL
  SELECT u.start, n.par, u.steps + 1 FROM up u JOIN nodes n ON n.id = u.cur
  WHERE n.par IS NOT NULL AND u.cur <> u.start AND u.steps < (SELECT count(*) FROM nodes)),
cyc AS (SELECT start AS id, min(steps) AS size FROM up WHERE cur = start GROUP BY 1),
plain AS (SELECT * FROM nodes WHERE id NOT IN (SELECT id FROM cyc)),
sub(seed, id) AS (
  SELECT id, id FROM plain
  UNION ALL
  SELECT s.seed, p.id FROM sub s JOIN plain p ON p.par = s.id)
SELECT n.task_id, count(*) AS subtree_size, CAST(sum(coalesce(h.hours, 0)) AS DECIMAL(38,4)) AS subtree_hours
FROM sub s JOIN plain h ON h.id = s.id JOIN plain n ON n.id = s.seed
GROUP BY n.task_id

-- Tasks that are their own ancestor, with cycle size and smallest member.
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
cyc AS (SELECT start AS id, min(steps) AS size FROM up WHERE cur = start GROUP BY 1)
SELECT n.task_id, CAST(c.size AS INT) AS cycle_size,
       (SELECT min(u.cur) FROM up u WHERE u.start = c.id AND u.steps <= c.size) AS cycle_id
FROM cyc c JOIN nodes n ON n.id = c.id

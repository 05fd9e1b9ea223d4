-- Monthly maintenance and project task-tree hours split over beneficiary cost centres.
WITH RECURSIVE ids AS (SELECT DISTINCT upper(trim(task_id)) AS id FROM tasks),
nodes AS (
  SELECT t.*, upper(trim(t.task_id)) AS id,
         CASE WHEN upper(trim(t.parent_id)) IN (SELECT id FROM ids) THEN upper(trim(t.parent_id)) END AS par
  FROM tasks t),
v AS (
  SELECT *, list_filter(list_transform(string_split(coalesce(beneficiaries, ''), ','), lambda x: upper(trim(x))),
                        lambda x: x <> '') AS toks
  FROM nodes WHERE active AND status NOT IN ('Rejected', 'Fail')),
rep AS (
  SELECT id, hours FROM v WHERE len(toks) > 0 AND upper(trim(process_id)) IN (
    SELECT upper(trim(request_id)) FROM work_requests WHERE workflow = 'MAINTENANCE' AND active)),
pc AS (SELECT id, par, hours FROM v WHERE len(toks) > 0 AND task_type = 'Project' AND id NOT IN (SELECT id FROM rep)),
proj AS (SELECT id, hours FROM pc WHERE id NOT IN (SELECT par FROM pc WHERE par IS NOT NULL)),
seeds AS (SELECT 'REPAIR' AS kind, id FROM rep WHERE hours > 0
          UNION ALL SELECT 'PROJECT', id FROM proj WHERE hours > 0),
walk(kind, id) AS (
  SELECT kind, id FROM seeds
  UNION
  SELECT w.kind, c.id FROM walk w JOIN v c ON c.par = w.id WHERE c.hours > 0),
s AS (
  SELECT w.kind, CAST(date_trunc('month', t.end_date) AS DATE) AS month, trim(t.manager_cost_center) AS own,
         ((2 * CAST(t.hours * 10000 AS HUGEINT) + 100 * len(t.toks)) // (200 * len(t.toks))) / 100 AS share,
         unnest(t.toks) AS tok
  FROM walk w JOIN v t ON t.id = w.id WHERE len(t.toks) > 0),
m AS (
  SELECT month, CAST(coalesce(sum(share) FILTER (WHERE kind = 'REPAIR'), 0) AS DECIMAL(38,2)) AS repair_hours,
         CAST(coalesce(sum(share) FILTER (WHERE kind = 'PROJECT'), 0) AS DECIMAL(38,2)) AS project_hours,
         CAST(coalesce(sum(share) FILTER (WHERE tok = own), 0) AS DECIMAL(38,2)) AS own_hours
  FROM s GROUP BY month)
SELECT month, repair_hours, project_hours, own_hours, CAST(repair_hours + project_hours AS DECIMAL(38,2)) AS total_hours,
       CASE WHEN repair_hours + project_hours <= 0 THEN 0
            ELSE CAST(round((repair_hours + project_hours - own_hours) / (repair_hours + project_hours) * 100) AS INT)
       END AS rate
FROM m

-- Leaf valid project tasks with hours per beneficiary, parent name and root status and beneficiaries.
WITH RECURSIVE ids AS (SELECT DISTINCT upper(trim(task_id)) AS id FROM tasks),
nodes AS (
  SELECT t.*, upper(trim(t.task_id)) AS id,
         CASE WHEN upper(trim(t.parent_id)) IN (SELECT id FROM ids) THEN upper(trim(t.parent_id)) END AS par
  FROM tasks t),
walk(root, id) AS (
  SELECT id, id FROM nodes WHERE par IS NULL
  UNION ALL
  SELECT w.root, n.id FROM walk w JOIN nodes n ON n.par = w.id),
proj AS (SELECT * FROM nodes WHERE active AND status NOT IN ('Rejected', 'Fail') AND task_type = 'Project'),
kept AS (
  SELECT p.*, list_filter(list_transform(string_split(coalesce(p.beneficiaries, ''), ','), lambda x: upper(trim(x))),
                          lambda x: x <> '') AS toks
  FROM proj p WHERE p.id NOT IN (SELECT par FROM proj WHERE par IS NOT NULL))
SELECT k.task_id, k.task_name, pa.task_name AS parent_name, r.task_id AS root_id, r.status AS root_status,
       r.beneficiaries AS root_beneficiaries,
       coalesce(k.toks[1], trim(k.manager_cost_center)) AS cost_center,
       CAST(CASE WHEN k.hours IS NULL THEN NULL
                 WHEN len(k.toks) > 0 THEN
                   -- exact half-away-from-zero rounding of hours / n to hundredths
                   sign(k.hours) * ((2 * CAST(abs(k.hours) * 10000 AS HUGEINT) + 100 * len(k.toks))
                                    // (200 * len(k.toks))) / 100
                 ELSE k.hours END AS DECIMAL(38,2)) AS hours_per_beneficiary
FROM kept k LEFT JOIN nodes pa ON pa.id = k.par LEFT JOIN walk w ON w.id = k.id LEFT JOIN nodes r ON r.id = w.root

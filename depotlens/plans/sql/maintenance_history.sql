-- Per active maintenance request: person actions, blocking step, linked tasks, failures, first rating.
WITH r AS (SELECT request_id, status, upper(trim(request_id)) AS pid FROM work_requests
           WHERE workflow = 'MAINTENANCE' AND active),
a AS (SELECT DISTINCT * FROM workflow_actions),
pa AS (SELECT upper(trim(process_id)) AS pid, count(*) FILTER (WHERE action IS NULL OR action <> 'WAIT') AS n
       FROM a GROUP BY 1),
bl AS (
  SELECT pid, level, action FROM (
    SELECT upper(trim(process_id)) AS pid, level, action,
           row_number() OVER (PARTITION BY upper(trim(process_id)) ORDER BY level ASC, acted_at DESC, action_id DESC) AS rn
    FROM a WHERE action IN ('WAIT', 'REJECT')) WHERE rn = 1),
tk AS (SELECT upper(trim(process_id)) AS pid, count(*) AS tc, count(*) FILTER (WHERE status = 'Fail') AS ft
       FROM tasks WHERE process_id IS NOT NULL GROUP BY 1),
fr AS (
  SELECT pid, rating FROM (
    SELECT upper(trim(process_id)) AS pid, rating,
           row_number() OVER (PARTITION BY upper(trim(process_id)) ORDER BY created_at, upper(trim(task_id))) AS rn
    FROM tasks WHERE process_id IS NOT NULL) WHERE rn = 1)
SELECT r.request_id, CASE WHEN coalesce(tk.ft, 0) > 0 THEN 'HandOverFail' ELSE r.status END AS request_status,
       coalesce(pa.n, 0) AS person_actions, bl.level AS blocking_level,
       coalesce(bl.action, 'APPROVAL') AS blocking_action, coalesce(tk.tc, 0) AS task_count,
       coalesce(tk.ft, 0) AS failed_tasks, fr.rating AS first_rating
FROM r LEFT JOIN pa USING (pid) LEFT JOIN bl USING (pid) LEFT JOIN tk USING (pid) LEFT JOIN fr USING (pid)

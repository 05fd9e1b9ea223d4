-- Development requests with the status folded from their approval actions.
WITH a AS (SELECT DISTINCT * FROM workflow_actions),
c AS (
  SELECT upper(trim(process_id)) AS pid,
         count(*) FILTER (WHERE action = 'WAITSTOP') AS ws, count(*) FILTER (WHERE action = 'STOP') AS st,
         count(*) FILTER (WHERE action = 'REJECT' AND level = 4) AS r4, count(*) FILTER (WHERE action = 'REJECT') AS rj,
         count(*) FILTER (WHERE action = 'APPROVAL') AS ap, count(*) FILTER (WHERE action = 'WAIT') AS wt,
         count(*) FILTER (WHERE action IS NOT NULL AND action <> 'NEW') AS total
  FROM a GROUP BY 1),
r AS (
  SELECT w.request_id, w.request_no, c.pid, coalesce(ws, 0) AS ws, coalesce(st, 0) AS st, coalesce(r4, 0) AS r4,
         coalesce(rj, 0) AS rj, coalesce(ap, 0) AS ap, coalesce(wt, 0) AS wt, coalesce(total, 0) AS total
  FROM work_requests w LEFT JOIN c ON c.pid = upper(trim(w.request_id))
  WHERE w.workflow = 'RD_REQUEST')
SELECT request_id, request_no,
       CASE WHEN ws > 0 THEN 'WAITSTOP' WHEN st > 0 THEN 'STOP' WHEN r4 > 0 THEN 'DISAGREE' WHEN rj > 0 THEN 'REJECT'
            WHEN pid IS NOT NULL AND ap = total THEN 'APPROVAL' WHEN wt > 0 THEN 'WAIT' ELSE 'WAITSEND' END AS wf_status,
       rj + ap AS done, total, CAST(rj + ap AS VARCHAR) || '/' || CAST(total AS VARCHAR) AS progress
FROM r

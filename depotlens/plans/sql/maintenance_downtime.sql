-- Whole hours from request to approval (or 2025-01-01) and the machine's repair count; rejected hidden.
WITH r AS (
  SELECT *, upper(trim(machine_id)) AS mid FROM work_requests WHERE workflow = 'MAINTENANCE' AND active),
c AS (SELECT mid, count(*) AS n FROM r WHERE mid IS NOT NULL GROUP BY 1)
SELECT r.request_id, r.mid AS machine_id, r.status, r.requested_at,
       CAST(trunc((epoch(coalesce(r.approved_at, TIMESTAMP '2025-01-01 00:00:00')) - epoch(r.requested_at)) / 3600)
            AS BIGINT) AS downtime_hours,
       c.n AS repair_count
FROM r LEFT JOIN c ON c.mid = r.mid
WHERE r.status IS NULL OR r.status <> 'Rejected'

-- Machines of active maintenance requests: latest requester and cost centre, most frequent cost centre.
WITH r AS (SELECT *, upper(trim(machine_id)) AS mid FROM work_requests
           WHERE workflow = 'MAINTENANCE' AND active AND machine_id IS NOT NULL),
latest AS (
  SELECT mid, requested_by AS custodian, trim(cost_center) AS cost_center, requested_at AS last_request_at FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY requested_at DESC, request_id DESC) AS rn FROM r)
  WHERE rn = 1),
grp AS (
  SELECT mid, g FROM (
    SELECT mid, trim(cost_center) AS g,
           row_number() OVER (PARTITION BY mid ORDER BY count(*) DESC, trim(cost_center) ASC NULLS FIRST) AS rn
    FROM r GROUP BY mid, trim(cost_center))
  WHERE rn = 1),
cnt AS (SELECT mid, count(*) AS requests FROM r GROUP BY 1)
SELECT l.mid AS machine_id, l.custodian, l.cost_center, grp.g AS maintenance_group, cnt.requests, l.last_request_at
FROM latest l LEFT JOIN grp USING (mid) JOIN cnt USING (mid)

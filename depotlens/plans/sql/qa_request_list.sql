-- Quality test requests with level-3 approval progress and master or typed names.
WITH a AS (SELECT DISTINCT * FROM workflow_actions),
p AS (
  SELECT upper(trim(process_id)) AS pid,
         count(*) FILTER (WHERE action IN ('APPROVAL', 'REJECT')) AS processed,
         count(*) FILTER (WHERE action IS NOT NULL AND action <> 'NEW') AS total
  FROM a WHERE level = 3 GROUP BY 1),
v AS (
  SELECT upper(trim(supplier_no)) AS vendor, arg_min(partner_name, partner_id) AS vendor_name
  FROM partners WHERE supplier_no IS NOT NULL GROUP BY 1)
SELECT w.request_id, w.request_no, w.status,
       CASE WHEN coalesce(w.is_periodic, false) THEN i.item_name ELSE w.typed_item_name END AS item_name,
       CASE WHEN coalesce(w.is_periodic, false) THEN v.vendor_name ELSE w.typed_vendor_name END AS vendor_name,
       coalesce(p.processed, 0) AS processed, coalesce(p.total, 0) AS total,
       CAST(coalesce(p.processed, 0) AS VARCHAR) || '/' || CAST(coalesce(p.total, 0) AS VARCHAR) AS progress
FROM work_requests w
LEFT JOIN p ON p.pid = upper(trim(w.request_id))
LEFT JOIN item_master i ON upper(trim(i.item_code)) = upper(trim(w.item_code))
LEFT JOIN v ON v.vendor = upper(trim(w.vendor_no))
WHERE w.workflow = 'QA_TEST' AND w.active

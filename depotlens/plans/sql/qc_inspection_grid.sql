-- Inspection lots by year, month, ISO week and day with completed and failed counts.
WITH l AS (
  SELECT CAST(requested_at AS DATE) AS d, status FROM work_requests
  WHERE workflow = 'QC_INSPECTION' AND active AND inspector IS NOT NULL AND trim(inspector) <> ''),
g AS (
  SELECT 'YEAR' AS grain, strftime(d, '%Y') AS period, status FROM l
  UNION ALL SELECT 'MONTH', strftime(d, '%Y-%m'), status FROM l
  UNION ALL SELECT 'WEEK', printf('%04d-W%02d', isoyear(d), week(d)), status FROM l
  UNION ALL SELECT 'DAY', strftime(d, '%Y-%m-%d'), status FROM l)
SELECT grain, period, count(*) AS lots, count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Failed') AS failed, 2.5 AS limit_pct
FROM g GROUP BY 1, 2

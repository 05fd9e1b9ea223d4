-- Demand trend per item from the four months before 2024-11, this year's monthly average and class ratios.
WITH n AS (
  SELECT upper(trim(item_code)) AS item_code,
         date_diff('month', DATE '2024-11-01', CAST(date_trunc('month', dispatched_at) AS DATE)) AS off, delivered
  FROM (SELECT DISTINCT * FROM delivery_notes)),
s AS (SELECT item_code, off, sum(delivered) AS actual FROM n WHERE off BETWEEN -10 AND -1 GROUP BY 1, 2),
si AS (SELECT s.*, it.class_1 FROM s LEFT JOIN (SELECT upper(trim(item_code)) AS item_code, class_1 FROM item_master) it
       USING (item_code)),
p AS (
  SELECT item_code, class_1,
         coalesce(sum(actual) FILTER (WHERE off = -4), 0) AS a1, coalesce(sum(actual) FILTER (WHERE off = -3), 0) AS a2,
         coalesce(sum(actual) FILTER (WHERE off = -2), 0) AS a3, coalesce(sum(actual) FILTER (WHERE off = -1), 0) AS a4,
         coalesce(sum(actual) FILTER (WHERE off >= -10), 0) AS ytd,
         max(off) FILTER (WHERE off >= -10 AND actual <> 0) AS last_off
  FROM si GROUP BY 1, 2),
c AS (
  SELECT class_1,
         coalesce(sum(actual) FILTER (WHERE off = -4), 0) AS c1, coalesce(sum(actual) FILTER (WHERE off = -3), 0) AS c2,
         coalesce(sum(actual) FILTER (WHERE off = -2), 0) AS c3, coalesce(sum(actual) FILTER (WHERE off = -1), 0) AS c4
  FROM si WHERE class_1 IS NOT NULL GROUP BY 1),
r AS (
  SELECT p.item_code, p.class_1, CAST(a1 AS DECIMAL(38,4)) AS a1, CAST(a2 AS DECIMAL(38,4)) AS a2,
         CAST(a3 AS DECIMAL(38,4)) AS a3, CAST(a4 AS DECIMAL(38,4)) AS a4,
         CASE WHEN a1 <> 0 THEN CAST(a2 AS DOUBLE) / CAST(a1 AS DOUBLE) END AS r1,
         CASE WHEN a2 <> 0 THEN CAST(a3 AS DOUBLE) / CAST(a2 AS DOUBLE) END AS r2,
         CASE WHEN a3 <> 0 THEN CAST(a4 AS DOUBLE) / CAST(a3 AS DOUBLE) END AS r3,
         CAST(a2 + a3 + a4 AS DOUBLE) / 3 AS mean_3m,
         CASE WHEN last_off IS NOT NULL THEN CAST(ytd AS DOUBLE) / (last_off + 10 + 1) END AS monthly_avg,
         CASE WHEN c1 <> 0 THEN CAST(c2 AS DOUBLE) / CAST(c1 AS DOUBLE) END AS class_r1,
         CASE WHEN c2 <> 0 THEN CAST(c3 AS DOUBLE) / CAST(c2 AS DOUBLE) END AS class_r2,
         CASE WHEN c3 <> 0 THEN CAST(c4 AS DOUBLE) / CAST(c3 AS DOUBLE) END AS class_r3
  FROM p LEFT JOIN c USING (class_1))
SELECT *,
       CASE WHEN a1 = 0 OR a2 = 0 OR a3 = 0 OR a4 = 0 THEN NULL
            WHEN r1 >= 1.15 AND r2 >= 1.15 AND r3 >= 1.15 AND mean_3m >= coalesce(monthly_avg, 0)
                 AND class_r1 >= 1.10 AND class_r2 >= 1.10 AND class_r3 >= 1.10 THEN 'UP'
            WHEN r1 <= 0.85 AND r2 <= 0.85 AND r3 <= 0.85 AND mean_3m <= coalesce(monthly_avg, 0)
                 AND class_r1 <= 0.80 AND class_r2 <= 0.80 AND class_r3 <= 0.80 THEN 'DOWN'
       END AS trend
FROM r

-- Delivered units per item in the twelve months before 2024-11, one column per month back.
WITH n AS (
  SELECT upper(trim(item_code)) AS item_code, delivered,
         date_diff('month', DATE '2024-11-01', CAST(date_trunc('month', dispatched_at) AS DATE)) AS off
  FROM (SELECT DISTINCT * FROM delivery_notes))
SELECT item_code,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -1), 0) AS DECIMAL(38,4)) AS m01,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -2), 0) AS DECIMAL(38,4)) AS m02,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -3), 0) AS DECIMAL(38,4)) AS m03,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -4), 0) AS DECIMAL(38,4)) AS m04,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -5), 0) AS DECIMAL(38,4)) AS m05,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -6), 0) AS DECIMAL(38,4)) AS m06,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -7), 0) AS DECIMAL(38,4)) AS m07,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -8), 0) AS DECIMAL(38,4)) AS m08,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -9), 0) AS DECIMAL(38,4)) AS m09,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -10), 0) AS DECIMAL(38,4)) AS m10,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -11), 0) AS DECIMAL(38,4)) AS m11,
  CAST(coalesce(sum(delivered) FILTER (WHERE off = -12), 0) AS DECIMAL(38,4)) AS m12
FROM n WHERE off BETWEEN -12 AND -1
GROUP BY item_code

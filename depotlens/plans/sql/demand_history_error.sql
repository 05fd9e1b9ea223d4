-- Six-month actuals, forward forecast, daily rates and mean absolute error per item, run month 2024-11.
WITH a AS (
  SELECT upper(trim(item_code)) AS item_code,
         date_diff('month', DATE '2024-11-01', CAST(date_trunc('month', dispatched_at) AS DATE)) AS off,
         sum(delivered) AS actual
  FROM (SELECT DISTINCT * FROM delivery_notes) GROUP BY 1, 2),
f AS (
  SELECT upper(trim(item_code)) AS item_code, date_diff('month', DATE '2024-11-01', month) AS off,
         sum(coalesce(quantity, 0)) AS fc
  FROM (SELECT DISTINCT * FROM demand_forecasts) GROUP BY 1, 2),
m AS (
  SELECT coalesce(a.item_code, f.item_code) AS item_code, coalesce(a.off, f.off) AS off,
         CAST(round(coalesce(a.actual, 0)) AS BIGINT) AS a, CAST(round(coalesce(f.fc, 0)) AS BIGINT) AS f
  FROM a FULL JOIN f ON a.item_code = f.item_code AND a.off = f.off
  WHERE coalesce(a.off, f.off) BETWEEN -12 AND 2),
p AS (
  SELECT item_code,
         coalesce(sum(a) FILTER (WHERE off BETWEEN -6 AND -1), 0) AS actual_6m,
         coalesce(sum(a) FILTER (WHERE off BETWEEN -12 AND -7), 0) AS actual_prev6m,
         coalesce(sum(f) FILTER (WHERE off BETWEEN 0 AND 2), 0) AS forecast_next3,
         coalesce(sum(abs(f - a)) FILTER (WHERE off BETWEEN -12 AND -1), 0) AS err,
         bool_or(a <> 0 OR f <> 0) AS active
  FROM m GROUP BY 1)
SELECT p.item_code, CAST(actual_6m AS BIGINT) AS actual_6m, CAST(actual_prev6m AS BIGINT) AS actual_prev6m,
       CAST(forecast_next3 AS BIGINT) AS forecast_next3,
       CAST(round(actual_6m / 180) AS BIGINT) AS hist_daily, CAST(round(forecast_next3 / 90) AS BIGINT) AS daily,
       CAST(round(err / 12) AS BIGINT) AS mad
FROM p JOIN (SELECT DISTINCT upper(trim(item_code)) AS item_code FROM item_master WHERE item_group < 400) i
  ON i.item_code = p.item_code
WHERE active

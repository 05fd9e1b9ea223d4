-- Units to move between regions so that November and December 2024 are covered, largest surplus to largest shortage.
WITH s AS (
  SELECT upper(trim(item_code)) AS item_code, upper(trim(warehouse)) AS warehouse, sum(quantity) AS qty
  FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE entry_type = 'N' AND subtype IN ('A', 'B', 'H') AND item_code IS NOT NULL AND quantity IS NOT NULL
    AND entry_date <= DATE '2024-11-15'
  GROUP BY 1, 2),
wh AS (
  SELECT * FROM (
    SELECT upper(trim(warehouse)) AS code, upper(trim(old_code)) AS old_code, region, warehouse_type,
           row_number() OVER (PARTITION BY upper(trim(warehouse)) ORDER BY from_date DESC, config_id DESC) AS rn
    FROM warehouse_configs) WHERE rn = 1),
r AS (
  SELECT s.item_code, s.qty, coalesce(a.region, b.region) AS region,
         coalesce(a.warehouse_type, b.warehouse_type) AS wtype, coalesce(a.code, b.code) AS code
  FROM s LEFT JOIN wh a ON a.code = s.warehouse
         LEFT JOIN (SELECT upper(trim(old_code)) AS old_code, min(upper(trim(warehouse))) AS code
                    FROM warehouse_configs WHERE old_code IS NOT NULL GROUP BY 1) o
           ON o.old_code = s.warehouse AND a.code IS NULL
         LEFT JOIN wh b ON b.code = o.code),
regions AS (SELECT unnest(['MB', 'MT', 'MN']) AS region),
stock AS (SELECT item_code, region, sum(qty) AS q FROM r WHERE wtype = 'MAIN' GROUP BY 1, 2),
need AS (
  SELECT upper(trim(item_code)) AS item_code, upper(trim(region)) AS region, sum(coalesce(quantity, 0)) AS q
  FROM (SELECT DISTINCT * FROM demand_forecasts)
  WHERE month IN (DATE '2024-11-01', DATE '2024-12-01') GROUP BY 1, 2),
gap AS (
  SELECT upper(trim(i.item_code)) AS item_code, g.region,
         CAST(round(coalesce(stock.q, 0)) AS BIGINT) - CAST(round(coalesce(need.q, 0)) AS BIGINT) AS q
  FROM item_master i CROSS JOIN regions g
  LEFT JOIN stock ON stock.item_code = upper(trim(i.item_code)) AND stock.region = g.region
  LEFT JOIN need ON need.item_code = upper(trim(i.item_code)) AND need.region = g.region
  WHERE NOT i.discontinued),
laid AS (
  SELECT item_code, region, q, sum(abs(q)) OVER (PARTITION BY item_code, q > 0 ORDER BY abs(q) DESC, region) AS upto
  FROM gap WHERE q <> 0)
SELECT a.item_code, a.region AS from_region, b.region AS to_region,
       CAST(least(a.upto, b.upto) - greatest(a.upto - a.q, b.upto + b.q) AS BIGINT) AS units
FROM laid a JOIN laid b ON a.item_code = b.item_code AND a.q > 0 AND b.q < 0
WHERE least(a.upto, b.upto) > greatest(a.upto - a.q, b.upto + b.q)

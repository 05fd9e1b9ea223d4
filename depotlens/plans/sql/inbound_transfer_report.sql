-- Inbound shipments matched to transfer receipts shared among the shipments of a transfer: detail rows and totals.
WITH inb AS (
  SELECT shipment_id, upper(trim(transfer_no)) AS transfer_no, upper(trim(delivery_no)) AS delivery_no,
         upper(trim(to_warehouse)) AS to_warehouse, upper(trim(carrier)) AS carrier,
         upper(trim(vehicle_type)) AS transport, ship_date, volume
  FROM shipments WHERE upper(trim(direction)) = 'IN'),
sl AS (
  SELECT DISTINCT entry_id, entry_date, upper(trim(warehouse)) AS warehouse, quantity, amount,
         upper(trim(transfer_no)) AS transfer_no, document, subtype
  FROM ledger_entries
  WHERE entry_type = 'N' AND subtype IN ('A', 'B', 'H') AND item_code IS NOT NULL AND quantity IS NOT NULL),
rc AS (
  SELECT transfer_no, warehouse,
         string_agg(DISTINCT strftime(entry_date, '%Y-%m-%d'), ', ' ORDER BY strftime(entry_date, '%Y-%m-%d')) AS dates,
         coalesce(string_agg(DISTINCT trim(document), ', ' ORDER BY trim(document)), '') AS documents,
         sum(quantity) AS units, sum(amount) AS value
  FROM sl WHERE transfer_no IS NOT NULL AND subtype = 'A' GROUP BY 1, 2),
sh AS (SELECT transfer_no, count(*) AS n FROM inb GROUP BY 1),
m AS (
  SELECT inb.*, rc.warehouse AS rwh, sh.n AS sharing, rc.dates, rc.documents,
         CAST(rc.units AS DOUBLE) / sh.n AS units, CAST(rc.value AS DOUBLE) / sh.n AS value
  FROM inb LEFT JOIN rc ON rc.transfer_no = inb.transfer_no LEFT JOIN sh ON sh.transfer_no = rc.transfer_no),
wh AS (
  SELECT code, region FROM (
    SELECT upper(trim(warehouse)) AS code, region,
           row_number() OVER (PARTITION BY upper(trim(warehouse)) ORDER BY from_date DESC, config_id DESC) AS rn
    FROM warehouse_configs) WHERE rn = 1),
det AS (
  SELECT 'DETAIL' AS row_type, coalesce(rwh, to_warehouse) AS receiving_warehouse, shipment_id, carrier, transport,
         ship_date, volume,
         CASE WHEN sharing IS NOT NULL THEN 'TRANSFER' END AS matched_to, dates, documents, units, value
  FROM m),
det2 AS (SELECT det.*, wh.region FROM det LEFT JOIN wh ON wh.code = det.receiving_warehouse),
ps AS (
  SELECT shipment_id, carrier, transport, first(region ORDER BY coalesce(units, 0) DESC, receiving_warehouse) AS region,
         min(volume) AS volume, sum(units) AS units, sum(value) AS value
  FROM det2 GROUP BY 1, 2, 3),
tot AS (
  SELECT carrier, transport, region, count(*) AS shipments, CAST(sum(value) AS DECIMAL(38,4)) AS value,
         CAST(sum(units) AS DECIMAL(38,4)) AS units, CAST(sum(volume) AS DECIMAL(38,4)) AS volume_m3
  FROM ps GROUP BY 1, 2, 3)
SELECT row_type, receiving_warehouse, shipment_id, carrier, transport, ship_date, volume, matched_to, dates, documents,
       CAST(units AS DECIMAL(38,4)) AS units, CAST(value AS DECIMAL(38,4)) AS value, region, CAST(NULL AS BIGINT) AS shipments, CAST(NULL AS DECIMAL(38,4)) AS volume_m3
FROM det2
UNION ALL
SELECT 'TOTAL', NULL, NULL, carrier, transport, NULL, NULL, NULL, NULL, NULL, units, value, region, shipments, volume_m3
FROM tot

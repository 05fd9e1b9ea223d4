-- Each shipment's volume with its trip's total and its share of it.
WITH s AS (SELECT shipment_id, trim(trip_no) AS trip_no, volume FROM shipments),
t AS (SELECT trip_no, sum(volume) AS tv FROM s GROUP BY 1)
SELECT s.shipment_id, s.trip_no, s.volume, CAST(t.tv AS DECIMAL(38,4)) AS trip_volume,
       CASE WHEN t.tv <> 0 THEN CAST(s.volume AS DOUBLE) / CAST(t.tv AS DOUBLE) END AS share
FROM s JOIN t USING (trip_no)

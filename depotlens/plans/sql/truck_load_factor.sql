-- Per truck trip and cost centre: volume against capacity, farthest drop and first delivery number.
WITH s AS (
  SELECT trim(trip_no) AS trip_no, trim(cost_center) AS cost_center, ship_date, volume, vehicle_capacity,
         distance_km, address, shipment_id, trim(delivery_no) AS delivery_no
  FROM shipments WHERE upper(trim(vehicle_type)) = 'TRUCK'),
a AS (
  SELECT trip_no, cost_center, min(ship_date) AS ship_date, sum(volume) AS v, max(vehicle_capacity) AS cap,
         max(distance_km) AS maxd, min(delivery_no) AS fd
  FROM s GROUP BY 1, 2),
far AS (
  SELECT trip_no, cost_center, address,
         row_number() OVER (PARTITION BY trip_no, cost_center ORDER BY distance_km DESC, shipment_id ASC) AS rn
  FROM s)
SELECT a.trip_no, a.cost_center, a.ship_date, CAST(a.v AS DECIMAL(38,4)) AS volume_m3, a.cap AS capacity,
       -- exact half-away-from-zero rounding of 100 * v / cap to hundredths, in integer arithmetic
       CAST(CASE WHEN a.cap IS NULL OR a.cap = 0 THEN 0
                 ELSE CAST(((2 * 10000 * CAST(a.v * 10000 AS HUGEINT) + CAST(a.cap * 10000 AS HUGEINT))
                            // (2 * CAST(a.cap * 10000 AS HUGEINT))) AS DECIMAL(38,2)) / 100 END
            AS DECIMAL(38,2)) AS load_pct,
       a.maxd AS max_distance, far.address AS far_address, a.fd AS first_delivery_no
FROM a JOIN far ON far.trip_no = a.trip_no AND far.cost_center = a.cost_center AND far.rn = 1

-- Freight cost of outbound shipments by day, cost centre, pricing type and carrier.
WITH s AS (
  SELECT shipment_id, ship_date, upper(trim(cost_center)) AS cost_center, upper(trim(pricing_type)) AS pricing_type,
         upper(trim(carrier)) AS carrier, upper(trim(province)) AS province, urban, volume, allocated_cost,
         sum(volume) OVER (PARTITION BY upper(trim(delivery_no)), upper(trim(partner_id))) AS total
  FROM shipments WHERE upper(trim(direction)) = 'OUT'),
m AS (
  SELECT s.shipment_id, t.price,
         row_number() OVER (PARTITION BY s.shipment_id ORDER BY t.created_at DESC, t.tariff_id DESC) AS rn
  FROM s JOIN freight_tariffs t
    ON upper(trim(t.carrier)) = s.carrier AND upper(trim(t.province)) = s.province
   AND t.volume_from <= s.total AND s.total <= t.volume_to),
c AS (
  SELECT s.*, m.price,
         CASE WHEN s.urban = false AND TRY_CAST(substr(s.province, 2) AS INT) BETWEEN 1 AND 25 THEN 1.4
              WHEN s.urban = false AND TRY_CAST(substr(s.province, 2) AS INT) BETWEEN 26 AND 63 THEN 1.3
              ELSE 1.0 END AS f
  FROM s LEFT JOIN m ON m.shipment_id = s.shipment_id AND m.rn = 1)
SELECT ship_date, cost_center, pricing_type, carrier, count(*) AS shipments,
       CAST(sum(volume) AS DECIMAL(38,4)) AS volume_m3,
       CAST(sum(CASE WHEN pricing_type = 'PART' THEN (CASE WHEN volume < 0.5 THEN price ELSE price * volume END) * f
                     WHEN pricing_type = 'FULL' THEN allocated_cost END) AS DECIMAL(38,6)) AS cost
FROM c GROUP BY 1, 2, 3, 4

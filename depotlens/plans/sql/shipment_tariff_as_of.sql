-- For each outbound shipment, the newest band tariff created by the end of its ship date.
WITH s AS (
  SELECT shipment_id, upper(trim(carrier)) AS c, upper(trim(province)) AS p, volume, ship_date
  FROM shipments WHERE upper(trim(direction)) = 'OUT'),
m AS (
  SELECT s.shipment_id, t.tariff_id, t.price,
         row_number() OVER (PARTITION BY s.shipment_id ORDER BY t.created_at DESC, t.tariff_id DESC) AS rn
  FROM s JOIN freight_tariffs t
    ON upper(trim(t.carrier)) = s.c AND upper(trim(t.province)) = s.p
   AND t.volume_from <= s.volume AND s.volume <= t.volume_to
   AND t.created_at < CAST(s.ship_date + 1 AS TIMESTAMP))
SELECT s.shipment_id, m.tariff_id, m.price FROM s LEFT JOIN m ON m.shipment_id = s.shipment_id AND m.rn = 1

-- Band tariff per outbound shipment; a blank tariff cost centre matches all, a matching one wins.
WITH s AS (
  SELECT shipment_id, upper(trim(carrier)) AS c, upper(trim(province)) AS p, upper(trim(cost_center)) AS cc, volume
  FROM shipments WHERE upper(trim(direction)) = 'OUT'),
m AS (
  SELECT s.shipment_id, t.tariff_id, t.price,
         coalesce(upper(trim(t.cost_center)) = s.cc AND trim(t.cost_center) <> '', false) AS specific,
         row_number() OVER (PARTITION BY s.shipment_id
                            ORDER BY coalesce(upper(trim(t.cost_center)) = s.cc AND trim(t.cost_center) <> '', false) DESC,
                                     t.created_at DESC, t.tariff_id DESC) AS rn
  FROM s JOIN freight_tariffs t
    ON upper(trim(t.carrier)) = s.c AND upper(trim(t.province)) = s.p
   AND t.volume_from <= s.volume AND s.volume <= t.volume_to
   AND (t.cost_center IS NULL OR trim(t.cost_center) = '' OR upper(trim(t.cost_center)) = s.cc))
SELECT s.shipment_id, m.tariff_id, m.price, m.specific
FROM s LEFT JOIN m ON m.shipment_id = s.shipment_id AND m.rn = 1

-- Revenue, goods cost and freight per customer and month; a note's freight is split over its lines by revenue.
WITH s AS (
  SELECT shipment_id, upper(trim(note_no)) AS note_no, ship_date, upper(trim(cost_center)) AS cost_center, upper(trim(pricing_type)) AS pricing_type,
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
  FROM s LEFT JOIN m ON m.shipment_id = s.shipment_id AND m.rn = 1),
freight AS (
  SELECT note_no, sum(CASE WHEN pricing_type = 'PART' THEN (CASE WHEN volume < 0.5 THEN price ELSE price * volume END) * f
                           WHEN pricing_type = 'FULL' THEN allocated_cost END) AS cost
  FROM c GROUP BY 1),
l AS (
  SELECT upper(trim(n.note_no)) AS note_no, upper(trim(n.customer_no)) AS customer_no,
         CAST(date_trunc('month', n.dispatched_at) AS DATE) AS month, n.delivered * coalesce(n.price, 0) AS revenue,
         n.delivered * coalesce(i.standard_cost, 0) AS goods_cost
  FROM (SELECT DISTINCT * FROM delivery_notes) n
  LEFT JOIN item_master i ON upper(trim(i.item_code)) = upper(trim(n.item_code))),
shared AS (
  SELECT l.*, coalesce(CAST(freight.cost AS DOUBLE), 0)
              * CASE WHEN sum(revenue) OVER note = 0 THEN 1.0 / count(*) OVER note
                     ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER note AS DOUBLE) END AS freight
  FROM l LEFT JOIN freight ON freight.note_no = l.note_no
  WINDOW note AS (PARTITION BY l.note_no)),
months AS (
  SELECT customer_no, month, CAST(sum(revenue) AS DECIMAL(38,8)) AS revenue,
         CAST(sum(goods_cost) AS DECIMAL(38,8)) AS goods_cost, sum(freight) AS freight
  FROM shared GROUP BY 1, 2)
SELECT *, CAST(revenue AS DOUBLE) - CAST(goods_cost AS DOUBLE) - freight AS margin,
       CASE WHEN revenue <> 0 THEN 100 * (CAST(revenue AS DOUBLE) - CAST(goods_cost AS DOUBLE) - freight)
                                   / CAST(revenue AS DOUBLE) END AS margin_pct
FROM months

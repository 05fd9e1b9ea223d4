-- Units this and last year, latest and highest price and first delivery per item, industry, chain and cost centre.
WITH ch AS (
  SELECT upper(trim(customer_no)) AS customer_no, arg_min(upper(trim(chain)), partner_id) AS chain
  FROM partners WHERE chain IS NOT NULL AND customer_no IS NOT NULL GROUP BY 1),
it AS (SELECT upper(trim(item_code)) AS item_code, industry_code FROM item_master),
n AS (
  SELECT note_line_id, upper(trim(item_code)) AS item_code, upper(trim(customer_no)) AS customer_no,
         upper(trim(cost_center)) AS cost_center, dispatched_at, CAST(dispatched_at AS DATE) AS d, delivered, price
  FROM (SELECT DISTINCT * FROM delivery_notes)),
l AS (
  SELECT n.*, ch.chain, it.industry_code,
         row_number() OVER (PARTITION BY n.item_code, it.industry_code, ch.chain, n.cost_center
                            ORDER BY (n.price IS NULL), n.dispatched_at DESC, n.note_line_id DESC) AS rn
  FROM n JOIN ch USING (customer_no) LEFT JOIN it USING (item_code)
  WHERE n.d <= DATE '2024-11-15')
SELECT item_code, industry_code, chain, cost_center,
       CAST(coalesce(sum(delivered) FILTER (WHERE year(d) = 2024), 0) AS DECIMAL(38,4)) AS units_ty,
       CAST(coalesce(sum(delivered) FILTER (WHERE year(d) = 2023), 0) AS DECIMAL(38,4)) AS units_ly,
       CAST(coalesce(max(price) FILTER (WHERE rn = 1), 0) AS DECIMAL(18,4)) AS latest_price,
       CAST(coalesce(max(price), 0) AS DECIMAL(18,4)) AS max_price,
       min(d) AS first_delivery
FROM l GROUP BY 1, 2, 3, 4

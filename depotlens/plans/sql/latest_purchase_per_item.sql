-- Each item's most recent purchase line: supplier, buyer, currency and price.
SELECT item_code, line_id, order_no, supplier_no, buyer, currency, price, created_at FROM (
  SELECT upper(trim(item_code)) AS item_code, line_id, order_no, partner_no AS supplier_no, buyer, currency, price,
         created_at,
         row_number() OVER (PARTITION BY upper(trim(item_code)) ORDER BY created_at DESC, line_id DESC) AS rn
  FROM order_lines WHERE order_kind = 'B')
WHERE rn = 1

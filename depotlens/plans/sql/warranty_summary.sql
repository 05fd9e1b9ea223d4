-- Sales and returned-goods intake this year (to 2024-11-15) and earlier per active item.
WITH ch AS (
  SELECT upper(trim(customer_no)) AS customer_no, arg_min(upper(trim(channel)), partner_id) AS channel
  FROM partners WHERE customer_no IS NOT NULL GROUP BY 1),
n AS (
  SELECT upper(trim(n.item_code)) AS item_code, CAST(n.dispatched_at AS DATE) AS d, n.delivered, ch.channel
  FROM (SELECT DISTINCT * FROM delivery_notes) n LEFT JOIN ch ON ch.customer_no = upper(trim(n.customer_no))),
s AS (
  SELECT item_code,
         sum(delivered) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15') AS sold_ty,
         sum(delivered) FILTER (WHERE d < DATE '2024-01-01') AS sold_before,
         sum(delivered) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15' AND channel = 'GT') AS sold_gt_ty,
         sum(delivered) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15' AND channel = 'MT') AS sold_mt_ty,
         sum(delivered) FILTER (WHERE d < DATE '2024-01-01' AND channel = 'GT') AS sold_gt_before,
         sum(delivered) FILTER (WHERE d < DATE '2024-01-01' AND channel = 'MT') AS sold_mt_before
  FROM n GROUP BY 1),
r0 AS (
  SELECT DISTINCT entry_id, upper(trim(item_code)) AS item_code, entry_date AS d, quantity,
         substr(upper(trim(cost_unit)), 1, 2) AS u
  FROM ledger_entries WHERE entry_type = 'N' AND subtype = 'H' AND quantity > 0),
r AS (
  SELECT item_code,
         sum(quantity) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15') AS returned_ty,
         sum(quantity) FILTER (WHERE d < DATE '2024-01-01') AS returned_before,
         sum(quantity) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15' AND u = 'QC') AS quality_faults_ty,
         sum(quantity) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15' AND u = 'PR') AS production_faults_ty,
         sum(quantity) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-11-15' AND u IS NULL) AS customer_returns_ty,
         sum(quantity) FILTER (WHERE d < DATE '2024-01-01' AND u = 'QC') AS quality_faults_before,
         sum(quantity) FILTER (WHERE d < DATE '2024-01-01' AND u = 'PR') AS production_faults_before,
         sum(quantity) FILTER (WHERE d < DATE '2024-01-01' AND u IS NULL) AS customer_returns_before
  FROM r0 GROUP BY 1),
it AS (SELECT upper(trim(item_code)) AS item_code, item_name, industry_code, class_1, main_supplier AS supplier
       FROM item_master WHERE NOT discontinued),
x AS (
  SELECT it.*,
         CAST(coalesce(s.sold_ty, 0) AS DECIMAL(38,4)) AS sold_ty,
         CAST(coalesce(s.sold_before, 0) AS DECIMAL(38,4)) AS sold_before,
         CAST(coalesce(s.sold_gt_ty, 0) AS DECIMAL(38,4)) AS sold_gt_ty,
         CAST(coalesce(s.sold_mt_ty, 0) AS DECIMAL(38,4)) AS sold_mt_ty,
         CAST(coalesce(s.sold_gt_before, 0) AS DECIMAL(38,4)) AS sold_gt_before,
         CAST(coalesce(s.sold_mt_before, 0) AS DECIMAL(38,4)) AS sold_mt_before,
         CAST(coalesce(r.returned_ty, 0) AS DECIMAL(38,4)) AS returned_ty,
         CAST(coalesce(r.returned_before, 0) AS DECIMAL(38,4)) AS returned_before,
         CAST(coalesce(r.quality_faults_ty, 0) AS DECIMAL(38,4)) AS quality_faults_ty,
         CAST(coalesce(r.production_faults_ty, 0) AS DECIMAL(38,4)) AS production_faults_ty,
         CAST(coalesce(r.customer_returns_ty, 0) AS DECIMAL(38,4)) AS customer_returns_ty,
         CAST(coalesce(r.quality_faults_before, 0) AS DECIMAL(38,4)) AS quality_faults_before,
         CAST(coalesce(r.production_faults_before, 0) AS DECIMAL(38,4)) AS production_faults_before,
         CAST(coalesce(r.customer_returns_before, 0) AS DECIMAL(38,4)) AS customer_returns_before
  FROM it LEFT JOIN s USING (item_code) LEFT JOIN r USING (item_code))
SELECT * FROM x
WHERE sold_ty <> 0 OR sold_before <> 0 OR returned_ty <> 0 OR returned_before <> 0

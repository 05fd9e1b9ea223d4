-- Web order items with the stage they have reached, over all history.
WITH o AS (
  SELECT *, upper(trim(order_no)) AS no FROM web_orders),
st AS (
  SELECT no, upper(trim(s.stage)) AS stage, coalesce(s.done_at, s.created_at) AS reached_at, s.stage_no, s.user_name,
         s.request_no, s.tracking_no
  FROM (SELECT no, unnest(stages) AS s FROM o) WHERE s.active),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY no, stage ORDER BY reached_at DESC, stage_no DESC) AS rn FROM st)
  WHERE rn = 1),
reached AS (
  SELECT o.no, p.reached_at AS picked_at, p.user_name AS picked_by, b.reached_at AS boxed_at, b.user_name AS boxed_by,
         h.reached_at AS handed_over_at, h.user_name AS handed_over_by, h.tracking_no,
         CASE WHEN h.no IS NOT NULL THEN 'OUT' WHEN b.no IS NOT NULL THEN 'PACKED' ELSE 'PICKING' END AS stage,
         CASE WHEN h.no IS NOT NULL THEN h.reached_at WHEN b.no IS NOT NULL THEN b.reached_at ELSE p.reached_at END AS stage_at,
         CASE WHEN h.no IS NOT NULL THEN h.request_no WHEN b.no IS NOT NULL THEN b.request_no
              ELSE p.request_no END AS request_no
  FROM o LEFT JOIN latest p ON p.no = o.no AND p.stage = 'PICKING' LEFT JOIN latest b ON b.no = o.no AND b.stage = 'PACKED'
  LEFT JOIN latest h ON h.no = o.no AND h.stage = 'OUT'
  WHERE p.no IS NOT NULL OR b.no IS NOT NULL OR h.no IS NOT NULL),
li AS (
  SELECT no, ordered_at, upper(trim(l.item_code)) AS item_code, l.quantity, l.components
  FROM (SELECT no, ordered_at, unnest(lines) AS l FROM o)),
asked AS (SELECT no, item_code, sum(quantity) AS quantity FROM li GROUP BY 1, 2),
comp AS (
  SELECT no, item_code, upper(trim(c.item_code)) AS part, c.valid_from,
         max(c.valid_from) OVER (PARTITION BY no, item_code) AS newest
  FROM (SELECT no, item_code, ordered_at, unnest(components) AS c FROM li)
  WHERE c.active AND c.valid_from <= ordered_at AND (c.valid_to IS NULL OR ordered_at <= c.valid_to)),
parts AS (SELECT DISTINCT no, item_code, part FROM comp WHERE valid_from = newest),
pk AS (
  SELECT no, upper(trim(p.item_code)) AS item_code, sum(p.quantity) AS quantity
  FROM (SELECT no, unnest(packed) AS p FROM o) GROUP BY 1, 2),
boxed AS (
  SELECT a.no, a.item_code, arg_min(pk.quantity, (CASE WHEN c.part = a.item_code THEN 0 ELSE 1 END, c.part)) AS quantity
  FROM asked a
  JOIN (SELECT * FROM parts UNION SELECT no, item_code, item_code FROM asked) c ON c.no = a.no AND c.item_code = a.item_code
  JOIN pk ON pk.no = a.no AND pk.item_code = c.part
  GROUP BY 1, 2),
names AS (SELECT no, item_code, string_agg(part, ', ' ORDER BY part) AS parts FROM parts GROUP BY 1, 2),
ready AS (
  SELECT no, max(e.updated_at) AS reached_at
  FROM (SELECT no, upper(trim(site)) AS site, unnest(events) AS e FROM o)
  WHERE (site, upper(trim(e.status))) IN (('SAN1', 'PROCESSED'), ('SAN2', 'PACKED'), ('SAN3', 'AWAITING')) GROUP BY 1),
d AS (
  SELECT r.no AS order_no, a.item_code, i.item_name, coalesce(names.parts, '') AS parts, upper(trim(o.site)) AS site,
         o.ordered_at, o.carrier, CAST(coalesce(boxed.quantity, a.quantity) AS DECIMAL(38,4)) AS quantity, r.stage,
         r.stage_at, r.request_no, r.picked_at, coalesce(u1.full_name, r.picked_by) AS picked_by, r.boxed_at,
         coalesce(u2.full_name, r.boxed_by) AS boxed_by, r.handed_over_at,
         coalesce(u3.full_name, r.handed_over_by) AS handed_over_by, coalesce(r.tracking_no, o.tracking_no) AS tracking_no,
         ready.reached_at AS marketplace_ready_at
  FROM reached r JOIN o ON o.no = r.no JOIN asked a ON a.no = r.no
  LEFT JOIN names ON names.no = a.no AND names.item_code = a.item_code
  LEFT JOIN boxed ON boxed.no = a.no AND boxed.item_code = a.item_code
  LEFT JOIN ready ON ready.no = r.no LEFT JOIN item_master i ON upper(trim(i.item_code)) = a.item_code
  LEFT JOIN users u1 ON u1.user_name = r.picked_by LEFT JOIN users u2 ON u2.user_name = r.boxed_by
  LEFT JOIN users u3 ON u3.user_name = r.handed_over_by)
SELECT * FROM d

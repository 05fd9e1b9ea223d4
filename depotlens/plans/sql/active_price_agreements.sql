-- Price lines valid on 2024-11-15 for active items, without discount articles.
SELECT p.price_id, upper(trim(p.list_code)) AS list_code, upper(trim(p.item_code)) AS item_code, i.item_name,
       upper(trim(i.class_1)) AS class_code, upper(trim(i.class_2)) AS group_code, upper(trim(p.partner_id)) AS partner_id,
       c.partner_name, upper(trim(p.chain)) AS chain, p.valid_from, p.valid_to, trim(p.unit) AS unit, p.price
FROM price_lists p
JOIN item_master i ON upper(trim(i.item_code)) = upper(trim(p.item_code)) AND NOT i.discontinued
LEFT JOIN partners c ON upper(trim(c.partner_id)) = upper(trim(p.partner_id))
WHERE TIMESTAMP '2024-11-15' BETWEEN p.valid_from AND p.valid_to AND NOT p.discount AND p.price IS NOT NULL

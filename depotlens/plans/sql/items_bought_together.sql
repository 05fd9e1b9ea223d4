-- Pairs of items on the same delivery note, with confidence both ways and lift.
WITH b AS (
  SELECT DISTINCT upper(trim(note_no)) AS note_no, upper(trim(item_code)) AS item FROM delivery_notes WHERE delivered > 0),
n AS (SELECT item, count(*) AS notes FROM b GROUP BY 1),
p AS (
  SELECT x.item AS item_a, y.item AS item_b, count(*) AS together
  FROM b x JOIN b y ON x.note_no = y.note_no AND x.item < y.item GROUP BY 1, 2)
SELECT p.item_a, p.item_b, p.together, a.notes AS notes_a, b2.notes AS notes_b,
       p.together / a.notes AS confidence_ab, p.together / b2.notes AS confidence_ba,
       p.together * (SELECT count(DISTINCT note_no) FROM b) / (CAST(a.notes AS DOUBLE) * b2.notes) AS lift
FROM p JOIN n a ON a.item = p.item_a JOIN n b2 ON b2.item = p.item_b

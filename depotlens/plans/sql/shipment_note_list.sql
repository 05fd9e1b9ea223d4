-- Per trip, its distinct delivery notes sorted and joined with ', ', and their count.
SELECT trim(trip_no) AS trip_no,
       coalesce(string_agg(DISTINCT upper(trim(note_no)), ', ' ORDER BY upper(trim(note_no))), '') AS notes,
       count(DISTINCT upper(trim(note_no))) AS note_count
FROM shipments GROUP BY 1

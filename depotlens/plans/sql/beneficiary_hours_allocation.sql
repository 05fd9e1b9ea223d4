-- Each valid task's hours shared evenly over its listed beneficiary cost centres.
WITH v AS (
  SELECT task_id, hours,
         list_filter(list_transform(string_split(coalesce(beneficiaries, ''), ','), lambda x: upper(trim(x))),
                     lambda x: x <> '') AS toks
  FROM tasks WHERE active AND status NOT IN ('Rejected', 'Fail')),
e AS (SELECT task_id, hours, len(toks) AS n, unnest(toks) AS tok FROM v WHERE hours > 0 AND len(toks) > 0)
SELECT task_id, tok AS cost_center,
       -- exact half-up rounding of hours / n to hundredths, times the token's occurrences
       CAST(((2 * CAST(hours * 10000 AS HUGEINT) + 100 * n) // (200 * n)) / 100 * count(*) AS DECIMAL(38,2)) AS allocated
FROM e GROUP BY task_id, tok, hours, n

-- Rows the flatten job appends: one per array element, typed to the target.
SELECT CAST(a AS INTEGER) AS a, CAST(b AS INTEGER) AS b, e.c1 AS c_c1, CAST(e.c2 AS INTEGER) AS c_c2
FROM (SELECT a, b, UNNEST(c) AS e FROM listing_documents)
WHERE (a IS NULL OR a BETWEEN -2147483648 AND 2147483647)
  AND (b IS NULL OR b BETWEEN -2147483648 AND 2147483647)
  AND (e.c2 IS NULL OR e.c2 BETWEEN -2147483648 AND 2147483647)
  AND (e.c1 IS NULL OR length(e.c1) <= 255)

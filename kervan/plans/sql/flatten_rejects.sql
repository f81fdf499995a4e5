-- Flattened rows that do not fit the target, with the first failing rule.
SELECT _id, a, b, c_c1, c_c2,
       CASE WHEN a NOT BETWEEN -2147483648 AND 2147483647 THEN 'a_range'
            WHEN b NOT BETWEEN -2147483648 AND 2147483647 THEN 'b_range'
            WHEN c_c2 NOT BETWEEN -2147483648 AND 2147483647 THEN 'c_c2_range'
            WHEN length(c_c1) > 255 THEN 'c_c1_length' END AS reason
FROM (SELECT _id, a, b, e.c1 AS c_c1, e.c2 AS c_c2 FROM (SELECT _id, a, b, UNNEST(c) AS e FROM listing_documents))
WHERE reason IS NOT NULL

-- One row per array element with its 0-based position.
SELECT _id, CAST(pos - 1 AS INTEGER) AS pos, a, b, e.c1 AS c1, e.c2 AS c2
FROM (SELECT _id, a, b, UNNEST(c) AS e, UNNEST(range(1, len(c) + 1)) AS pos FROM listing_documents)

-- Documents per array size and the rows they flatten to.
SELECT CAST(len(c) AS INTEGER) AS n_items, COUNT(*) AS documents,
       COALESCE(CAST(len(c) AS BIGINT) * COUNT(*), 0) AS output_rows
FROM listing_documents GROUP BY len(c)

-- Groups of documents with equal (a, b, c), ids sorted by code point.
SELECT list_sort(list(_id))[1] AS first_id, COUNT(*) AS copies, list_sort(list(_id)) AS ids
FROM listing_documents GROUP BY a, b, c HAVING COUNT(*) >= 2

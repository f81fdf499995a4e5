-- Offer-file lines parsed under the declared fields, with a bad flag.
WITH l AS (SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM offer_lines),
     j AS (SELECT line_no, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS doc FROM l),
     k AS (
       SELECT line_no, doc,
              doc IS NOT NULL
              AND coalesce(json_type(doc, '$.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
              AND coalesce(json_type(doc, '$.product'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(doc, '$.description'), 'NULL') IN ('NULL', 'VARCHAR')
              AND coalesce(json_type(doc, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
              AND coalesce(json_type(doc, '$.kdv'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS ok
       FROM j)
SELECT line_no,
       CASE WHEN ok THEN CAST(json_extract_string(doc, '$.id') AS BIGINT) END AS id,
       CASE WHEN ok THEN json_extract_string(doc, '$.product') END AS product,
       CASE WHEN ok THEN json_extract_string(doc, '$.description') END AS description,
       CASE WHEN ok THEN CAST(json_extract_string(doc, '$.price') AS BIGINT) END AS price,
       CASE WHEN ok THEN CAST(json_extract_string(doc, '$.kdv') AS DOUBLE) END AS kdv,
       NOT ok AS bad
FROM k

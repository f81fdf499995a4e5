-- VAT-inclusive price of every decoded feed record.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM price_feed),
     j AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc FROM r),
     t AS (
       SELECT *, json_type(doc, '$.id') AS t_id, json_type(doc, '$.price') AS t_price,
              json_type(doc, '$.kdv') AS t_kdv, json_type(doc, '$.timestamp_column') AS t_ts,
              json_extract_string(doc, '$.price') AS s_price, json_extract_string(doc, '$.timestamp_column') AS s_ts
       FROM j WHERE doc IS NOT NULL),
     ok AS (
       SELECT * FROM t
       WHERE coalesce(t_id, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
         AND (coalesce(t_price, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
              OR (t_price = 'VARCHAR' AND regexp_full_match(s_price, '[0-9]+')))
         AND coalesce(t_kdv, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
         AND (coalesce(t_ts, 'NULL') = 'NULL'
              OR (t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND TRY_CAST(s_ts AS TIMESTAMP) IS NOT NULL)))
SELECT topic, "partition", "offset", CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id,
       CAST(s_price AS BIGINT) AS price, CAST(json_extract_string(doc, '$.kdv') AS DOUBLE) AS kdv,
       CAST(s_price AS BIGINT)::DOUBLE * (1 + CAST(json_extract_string(doc, '$.kdv') AS DOUBLE)) AS price_with_kdv
FROM ok

-- Feed records that do not decode under the declared offer schema.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM price_feed),
     j AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc FROM r),
     t AS (
       SELECT *, json_type(doc, '$.id') AS t_id, json_type(doc, '$.price') AS t_price,
              json_type(doc, '$.kdv') AS t_kdv, json_type(doc, '$.timestamp_column') AS t_ts,
              json_extract_string(doc, '$.price') AS s_price, json_extract_string(doc, '$.timestamp_column') AS s_ts
       FROM j)
SELECT topic, "partition", "offset",
       CASE WHEN doc IS NULL THEN 'invalid_json' ELSE 'bad_value' END AS reason
FROM t
WHERE doc IS NULL
   OR NOT (coalesce(t_id, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT'))
   OR NOT (coalesce(t_price, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
           OR (t_price = 'VARCHAR' AND regexp_full_match(s_price, '[0-9]+')))
   OR NOT (coalesce(t_kdv, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
   OR NOT (coalesce(t_ts, 'NULL') = 'NULL'
           OR (t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
               AND TRY_CAST(s_ts AS TIMESTAMP) IS NOT NULL))

-- Envelope and payload shape of each gauge body.
WITH b AS (
  SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS j FROM gauge_docs
), v AS (
  SELECT doc_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM b
)
SELECT doc_id,
       j IS NOT NULL AS is_json,
       CASE WHEN j IS NULL THEN NULL
            WHEN NOT json_exists(j, '$.data') THEN 'absent'
            WHEN json_type(j, '$.data') = 'NULL' THEN 'null'
            WHEN json_type(j, '$.data') = 'OBJECT' THEN 'object'
            WHEN json_type(j, '$.data') = 'ARRAY' THEN 'array'
            ELSE 'other' END AS data_shape,
       json_extract_string(j, '$.status.error_code') AS error_code,
       CAST(CASE WHEN j IS NULL THEN NULL
            WHEN json_type(j, '$.data') = 'OBJECT' THEN 1
            WHEN json_type(j, '$.data') = 'ARRAY' THEN json_array_length(j, '$.data')
            ELSE 0 END AS INTEGER) AS record_count
FROM v

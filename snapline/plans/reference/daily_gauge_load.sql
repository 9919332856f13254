-- Gauge readings of both payload shapes, unique on update_time, latest landing winning.
WITH valid AS (
  SELECT doc_id, path, modified_at, CASE WHEN json_valid(body) THEN body END AS body FROM gauge_docs
), docs AS (
  SELECT doc_id, path, modified_at, body FROM valid
  WHERE json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') IN ('OBJECT', 'ARRAY')
    AND coalesce(json_extract_string(body, '$.status.error_code'), '0') = '0'
), recs AS (
  SELECT doc_id, path, modified_at, 0 AS ordinal, json_extract(body, '$.data') AS r
  FROM docs WHERE json_type(body, '$.data') = 'OBJECT'
  UNION ALL
  SELECT doc_id, path, modified_at,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS ordinal,
         unnest(json_extract(body, '$.data[*]')) AS r
  FROM docs WHERE json_type(body, '$.data') = 'ARRAY'
), typed AS (
  SELECT doc_id, path, modified_at, ordinal,
         CASE WHEN json_type(r, '$.value') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.value') AS INTEGER) END AS value,
         json_extract_string(r, '$.value_classification') AS value_classification,
         CASE WHEN json_extract_string(r, '$.update_time') IS NOT NULL THEN
                CASE WHEN regexp_full_match(json_extract_string(r, '$.update_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                     THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(r, '$.update_time'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(r, '$.update_time') ELSE json_extract_string(r, '$.update_time') || 'Z' END AS TIMESTAMPTZ))) END
              WHEN regexp_full_match(json_extract_string(r, '$.timestamp'), '-?\d{1,12}')
                THEN timezone('UTC', to_timestamp(CAST(json_extract_string(r, '$.timestamp') AS BIGINT)))
         END AS update_time
  FROM recs
)
SELECT value, value_classification, update_time FROM typed
WHERE update_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY update_time ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1

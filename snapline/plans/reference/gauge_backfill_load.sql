-- History-list readings, one per time, latest landing winning.
WITH valid AS (
  SELECT doc_id, path, modified_at, CASE WHEN json_valid(body) THEN body END AS body FROM gauge_docs
), docs AS (
  SELECT * FROM valid WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT doc_id, path, modified_at, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS ordinal,
         unnest(json_extract(body, '$.data[*]')) AS r
  FROM docs
), typed AS (
  SELECT doc_id, path, modified_at, ordinal,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.timestamp'), '-?\d{1,12}')
              THEN timezone('UTC', to_timestamp(CAST(json_extract_string(r, '$.timestamp') AS BIGINT))) END AS update_time,
         CASE WHEN json_type(r, '$.value') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.value') AS INTEGER) END AS value,
         json_extract_string(r, '$.value_classification') AS value_classification
  FROM recs
)
SELECT update_time, value, value_classification FROM typed WHERE update_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY update_time ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1

-- One row per reading record of either payload shape, raw text kept.
WITH valid AS (
  SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS body FROM gauge_docs
), docs AS (
  SELECT * FROM valid WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.data') IN ('OBJECT', 'ARRAY')
), recs AS (
  SELECT doc_id, 0 AS ordinal, json_extract(body, '$.data') AS r FROM docs WHERE json_type(body, '$.data') = 'OBJECT'
  UNION ALL
  SELECT doc_id, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))), unnest(json_extract(body, '$.data[*]'))
  FROM docs WHERE json_type(body, '$.data') = 'ARRAY'
)
SELECT doc_id, CAST(ordinal AS INTEGER) AS ordinal,
       CASE WHEN json_type(r, '$.value') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.value') AS INTEGER) END AS value,
       json_extract_string(r, '$.value_classification') AS value_classification,
       json_extract_string(r, '$.update_time') AS update_time,
       json_extract_string(r, '$.timestamp') AS timestamp
FROM recs

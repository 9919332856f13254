-- Asset records with 1 <= id <= 999.
WITH v AS (
  SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS j FROM asset_docs
), docs AS (
  SELECT doc_id, j FROM v WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
), members AS (
  SELECT doc_id, k AS map_key, json_extract(j, '$.data."' || k || '"') AS r
  FROM (SELECT doc_id, j, unnest(json_keys(j, '$.data')) AS k FROM docs)
), typed AS (
  SELECT doc_id, map_key,
         CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) END AS id,
         json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.symbol') AS symbol
  FROM members
)
SELECT * FROM typed WHERE id BETWEEN 1 AND 999

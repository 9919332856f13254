-- How many coins currently carry each tag.
WITH v AS (
  SELECT doc_id, path, modified_at, CASE WHEN json_valid(body) THEN body END AS j FROM asset_docs
), docs AS (
  SELECT * FROM v
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
    AND coalesce(json_extract_string(j, '$.status.error_code'), '0') = '0'
), members AS (
  SELECT doc_id, path, modified_at, k AS map_key, json_extract(j, '$.data."' || k || '"') AS r
  FROM (SELECT *, unnest(json_keys(j, '$.data')) AS k FROM docs)
), typed AS (
  SELECT doc_id, path, modified_at, map_key,
         CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.id') AS INTEGER) END AS id,
         json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.symbol') AS symbol,
         json_extract_string(r, '$.category') AS category, json_extract_string(r, '$.description') AS description,
         json_extract_string(r, '$.slug') AS slug, json_extract_string(r, '$.logo') AS logo,
         json_extract_string(r, '$.subreddit') AS subreddit, json_extract_string(r, '$.notice') AS notice,
         CASE WHEN json_type(r, '$.tags') = 'ARRAY' THEN json_extract_string(r, '$.tags[*]') END AS t,
         CASE WHEN json_type(r, '$."tag-names"') = 'ARRAY' THEN json_extract_string(r, '$."tag-names"[*]') END AS n,
         CASE WHEN json_type(r, '$."tag-groups"') = 'ARRAY' THEN json_extract_string(r, '$."tag-groups"[*]') END AS g,
         CASE WHEN regexp_full_match(json_extract_string(r, '$.date_added'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(r, '$.date_added'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(r, '$.date_added') ELSE json_extract_string(r, '$.date_added') || 'Z' END AS TIMESTAMPTZ))) END AS date_added
  FROM members
), current AS (
  SELECT id, t FROM typed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, path DESC, doc_id DESC, map_key) = 1
)
SELECT tag, count(*) AS coins
FROM (SELECT DISTINCT id, unnest(t) AS tag FROM current)
WHERE tag IS NOT NULL GROUP BY tag

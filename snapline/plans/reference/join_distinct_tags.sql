-- Tag arrays joined with ',' without nulls or later repeats, first-seen order kept.
WITH v AS (
  SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS j FROM asset_docs
), docs AS (
  SELECT doc_id, j FROM v WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
), members AS (
  SELECT doc_id, k AS map_key, json_extract(j, '$.data."' || k || '"') AS r
  FROM (SELECT doc_id, j, unnest(json_keys(j, '$.data')) AS k FROM docs)
), arrays AS (
  SELECT doc_id, map_key,
         CASE WHEN json_type(r, '$.tags') = 'ARRAY' THEN json_extract_string(r, '$.tags[*]') END AS t,
         CASE WHEN json_type(r, '$."tag-names"') = 'ARRAY' THEN json_extract_string(r, '$."tag-names"[*]') END AS n,
         CASE WHEN json_type(r, '$."tag-groups"') = 'ARRAY' THEN json_extract_string(r, '$."tag-groups"[*]') END AS g
  FROM members
)
SELECT doc_id, map_key,
       coalesce(array_to_string(list_filter(t, lambda x, i: x IS NOT NULL AND list_position(t, x) = i), ','), '') AS tags,
       coalesce(array_to_string(list_filter(n, lambda x, i: x IS NOT NULL AND list_position(n, x) = i), ','), '') AS tag_names,
       coalesce(array_to_string(list_filter(g, lambda x, i: x IS NOT NULL AND list_position(g, x) = i), ','), '') AS tag_groups
FROM arrays

-- Metadata fields that changed between each coin's consecutive landed records.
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
), recs AS (
  SELECT id, doc_id, modified_at, path, map_key, name, symbol, category, description, slug, logo, subreddit, notice,
         coalesce(array_to_string(list_filter(t, lambda x, i: x IS NOT NULL AND list_position(t, x) = i), ','), '') AS tags,
         coalesce(array_to_string(list_filter(n, lambda x, i: x IS NOT NULL AND list_position(n, x) = i), ','), '') AS tag_names,
         coalesce(array_to_string(list_filter(g, lambda x, i: x IS NOT NULL AND list_position(g, x) = i), ','), '') AS tag_groups,
         date_added
  FROM typed
), lagged AS (
  SELECT *,
         row_number() OVER w AS rn,
         lag(name) OVER w AS p_name, lag(symbol) OVER w AS p_symbol, lag(category) OVER w AS p_category,
         lag(description) OVER w AS p_description, lag(slug) OVER w AS p_slug, lag(logo) OVER w AS p_logo,
         lag(subreddit) OVER w AS p_subreddit, lag(notice) OVER w AS p_notice, lag(tags) OVER w AS p_tags,
         lag(tag_names) OVER w AS p_tag_names, lag(tag_groups) OVER w AS p_tag_groups, lag(date_added) OVER w AS p_date_added
  FROM recs WINDOW w AS (PARTITION BY id ORDER BY modified_at, path, doc_id, map_key DESC)
), changes AS (
  SELECT id, modified_at AS changed_at, doc_id,
         list_filter([
           CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
           CASE WHEN symbol IS DISTINCT FROM p_symbol THEN 'symbol' END,
           CASE WHEN category IS DISTINCT FROM p_category THEN 'category' END,
           CASE WHEN description IS DISTINCT FROM p_description THEN 'description' END,
           CASE WHEN slug IS DISTINCT FROM p_slug THEN 'slug' END,
           CASE WHEN logo IS DISTINCT FROM p_logo THEN 'logo' END,
           CASE WHEN subreddit IS DISTINCT FROM p_subreddit THEN 'subreddit' END,
           CASE WHEN notice IS DISTINCT FROM p_notice THEN 'notice' END,
           CASE WHEN tags IS DISTINCT FROM p_tags THEN 'tags' END,
           CASE WHEN tag_names IS DISTINCT FROM p_tag_names THEN 'tag_names' END,
           CASE WHEN tag_groups IS DISTINCT FROM p_tag_groups THEN 'tag_groups' END,
           CASE WHEN date_added IS DISTINCT FROM p_date_added THEN 'date_added' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM lagged WHERE rn > 1
)
SELECT * FROM changes WHERE len(changed) > 0

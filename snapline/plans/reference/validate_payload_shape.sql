-- Documents that must not be loaded, with the first failing check.
WITH g AS (
  SELECT doc_id, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS j
  FROM gauge_docs
), a AS (
  SELECT doc_id, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS j
  FROM asset_docs
), reasons AS (
  SELECT 'index' AS feed, doc_id,
         CASE WHEN coalesce(status.error_code, '') <> '0' THEN 'error_envelope' WHEN data IS NULL THEN 'missing_data' END AS reject_reason
  FROM index_docs
  UNION ALL
  SELECT 'gauge', doc_id,
         CASE WHEN j IS NULL THEN 'unparseable'
              WHEN coalesce(json_extract_string(j, '$.status.error_code'), '0') <> '0' THEN 'error_envelope'
              WHEN NOT json_exists(j, '$.data') OR json_type(j, '$.data') = 'NULL' THEN 'missing_data'
              WHEN json_type(j, '$.data') NOT IN ('OBJECT', 'ARRAY') THEN 'wrong_shape' END
  FROM g
  UNION ALL
  SELECT 'news', page_id, CASE WHEN envelope_key IS NULL THEN 'error_envelope' END FROM news_pages
  UNION ALL
  SELECT 'categories', doc_id,
         CASE WHEN coalesce(status.error_code, '') <> '0' THEN 'error_envelope' WHEN data IS NULL THEN 'missing_data' END
  FROM category_docs
  UNION ALL
  SELECT 'assets', doc_id,
         CASE WHEN j IS NULL THEN 'unparseable'
              WHEN coalesce(json_extract_string(j, '$.status.error_code'), '0') <> '0' THEN 'error_envelope'
              WHEN NOT json_exists(j, '$.data') OR json_type(j, '$.data') = 'NULL' THEN 'missing_data'
              WHEN json_type(j, '$.data') <> 'OBJECT' THEN 'wrong_shape' END
  FROM a
  UNION ALL
  SELECT 'funds', doc_id, CASE WHEN data IS NULL THEN 'missing_data' END FROM fund_docs
)
SELECT * FROM reasons WHERE reject_reason IS NOT NULL

-- Landed JSON files whose base name contains 'historical'.
WITH m AS (
  SELECT 'index' AS feed, doc_id, path FROM index_docs
  UNION ALL SELECT 'index_history', doc_id, path FROM index_history_docs
  UNION ALL SELECT 'gauge', doc_id, path FROM gauge_docs
  UNION ALL SELECT 'news', page_id, path FROM news_pages
  UNION ALL SELECT 'categories', doc_id, path FROM category_docs
  UNION ALL SELECT 'assets', doc_id, path FROM asset_docs
  UNION ALL SELECT 'funds', doc_id, path FROM fund_docs
)
SELECT feed, doc_id, path FROM m
WHERE contains(regexp_extract(path, '[^/]*$'), 'historical') AND ends_with(regexp_extract(path, '[^/]*$'), '.json')

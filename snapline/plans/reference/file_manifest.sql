-- Every landed document of every feed.
SELECT 'index' AS feed, doc_id, path, modified_at AS modificationTime FROM index_docs
UNION ALL SELECT 'index_history', doc_id, path, modified_at FROM index_history_docs
UNION ALL SELECT 'gauge', doc_id, path, modified_at FROM gauge_docs
UNION ALL SELECT 'news', page_id, path, modified_at FROM news_pages
UNION ALL SELECT 'categories', doc_id, path, modified_at FROM category_docs
UNION ALL SELECT 'assets', doc_id, path, modified_at FROM asset_docs
UNION ALL SELECT 'funds', doc_id, path, modified_at FROM fund_docs

-- News pages with at least one article row.
SELECT p.page_id, p.path, p.items, count(*) AS article_count
FROM news_pages p JOIN news_articles a USING (page_id)
GROUP BY p.page_id, p.path, p.items

-- Per backfill page: article count, oldest and newest time, next cursor.
WITH pages AS (
  SELECT page_id, nullif(regexp_extract(regexp_extract(path, '[^/]*$'), 'news_historical_(.*)_p\d+', 1), '') AS run,
         TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '_p(\d+)', 1) AS INTEGER) AS page_no
  FROM news_pages WHERE path LIKE '%/news/historical/%'
), arts AS (
  SELECT page_id,
         coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ)) END) AS t
  FROM news_articles
)
SELECT p.page_id, p.run, p.page_no, count(a.page_id) AS article_count, min(a.t) AS oldest_published,
       max(a.t) AS newest_published, min(a.t) - INTERVAL 1 MINUTE AS next_cursor
FROM pages p LEFT JOIN arts a USING (page_id)
GROUP BY p.page_id, p.run, p.page_no

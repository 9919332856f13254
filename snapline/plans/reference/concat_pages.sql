-- Articles of each backfill run in page order, then position; repeats kept.
WITH pages AS (
  SELECT page_id, regexp_extract(regexp_extract(path, '[^/]*$'), 'news_historical_(.*)_p\d+', 1) AS run,
         TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '_p(\d+)', 1) AS INTEGER) AS page_no
  FROM news_pages WHERE path LIKE '%/news/historical/%'
)
SELECT nullif(run, '') AS run,
       row_number() OVER (PARTITION BY run ORDER BY page_no, page_id, position, item_id) - 1 AS run_ordinal,
       page_no, position, item_id, url
FROM news_articles JOIN pages USING (page_id)

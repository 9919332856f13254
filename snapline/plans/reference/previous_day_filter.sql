-- Articles of daily pages published on the day before the page's run date.
WITH pages AS (
  SELECT page_id, TRY_CAST(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), 'news_(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS run_date
  FROM news_pages WHERE path LIKE '%/news/daily/%'
), arts AS (
  SELECT page_id, item_id, url,
         coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ)) END) AS time_published
  FROM news_articles
)
SELECT page_id, item_id, url, time_published, run_date
FROM arts JOIN pages USING (page_id)
WHERE time_published >= CAST(run_date - 1 AS TIMESTAMP) AND time_published < CAST(run_date AS TIMESTAMP)

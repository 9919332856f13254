-- One row per url: the smallest item_id's fields and the number of copies.
WITH firsts AS (
  SELECT url, item_id, title, source, time_published FROM news_articles WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1
), copies AS (
  SELECT url, count(*) AS copies FROM news_articles WHERE url IS NOT NULL GROUP BY url
)
SELECT f.url, f.item_id, f.title, f.source,
       coalesce(
         CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
         CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ))) END) AS time_published,
       c.copies
FROM firsts f JOIN copies c USING (url)

-- Gap or overlap between consecutive backfill pages of a run.
WITH pages AS (
  SELECT page_id, nullif(regexp_extract(regexp_extract(path, '[^/]*$'), 'news_historical_(.*)_p\d+', 1), '') AS run,
         TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '_p(\d+)', 1) AS INTEGER) AS page_no
  FROM news_pages WHERE path LIKE '%/news/historical/%'
), arts AS (
  SELECT page_id, url,
         coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ)) END) AS t
  FROM news_articles
), stats AS (
  SELECT p.page_id, p.run, p.page_no, min(a.t) AS oldest, max(a.t) AS newest
  FROM pages p LEFT JOIN arts a USING (page_id) GROUP BY 1, 2, 3
)
SELECT c.run, c.page_no, p.oldest AS prev_oldest, c.newest AS this_newest,
       CAST(trunc((epoch_us(p.oldest) - epoch_us(c.newest)) / 1000000.0) AS BIGINT) AS gap_seconds,
       (SELECT count(*) FROM (SELECT DISTINCT url FROM arts WHERE page_id = c.page_id AND url IS NOT NULL
                              INTERSECT SELECT DISTINCT url FROM arts WHERE page_id = p.page_id AND url IS NOT NULL)) AS repeated
FROM stats c JOIN stats p ON p.run = c.run AND p.page_no = c.page_no - 1

-- The index level before each article and the first one at least an hour after it.
WITH arts AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(time_published AS TIMESTAMPTZ)) END) AS t
  FROM (SELECT * FROM news_articles WHERE url IS NOT NULL QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1)
), snaps AS (
  SELECT data.value AS value, modified_at, path, doc_id,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS seen
  FROM index_docs WHERE data.value IS NOT NULL AND status.error_code = '0'
), levels AS (
  SELECT seen, value FROM snaps WHERE seen IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seen ORDER BY modified_at DESC, path DESC, doc_id DESC) = 1
)
SELECT a.url, a.t AS time_published, b.seen AS before_at, b.value AS level_before, c.seen AS after_at, c.value AS level_after,
       c.value / nullif(b.value, 0) - 1 AS reaction
FROM (SELECT url, t FROM arts WHERE t IS NOT NULL) a
ASOF LEFT JOIN levels b ON a.t > b.seen
ASOF LEFT JOIN levels c ON a.t + INTERVAL 60 MINUTE <= c.seen

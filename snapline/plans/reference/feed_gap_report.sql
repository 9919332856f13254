-- Ranges of days without data, per feed, between its first and last covered day.
WITH spans AS (
  SELECT 'index' AS feed, CAST(last_update AS DATE) AS a, CAST(last_update AS DATE) AS b FROM ({{daily_index_load}})
  UNION ALL SELECT 'index', CAST(last_update AS DATE), CAST(last_update AS DATE) FROM ({{index_backfill_load}})
  UNION ALL SELECT 'gauge', CAST(update_time AS DATE), CAST(update_time AS DATE) FROM ({{daily_gauge_load}})
  UNION ALL
  SELECT 'news', d - 1, d - 1
  FROM (SELECT TRY_CAST(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), 'news_(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS d
        FROM news_pages WHERE envelope_key IS NOT NULL AND path LIKE '%/news/daily/%')
  UNION ALL
  SELECT 'news', CAST(oldest_published AS DATE), CAST(newest_published AS DATE)
  FROM ({{page_cursor}}) WHERE page_id IN (SELECT page_id FROM news_pages WHERE envelope_key IS NOT NULL)
), ends AS (
  SELECT DISTINCT feed, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans WHERE a IS NOT NULL
), following AS (
  SELECT feed, day, lead(day) OVER (PARTITION BY feed ORDER BY day) AS after FROM ends
)
SELECT feed, day + 1 AS gap_start, after - 1 AS gap_end, CAST(after - day - 1 AS INTEGER) AS missing_days
FROM following WHERE after - day > 1

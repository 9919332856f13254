-- Runs of articles about a ticker, each at most 15 minutes after the one before it.
WITH arts AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(time_published AS TIMESTAMPTZ)) END) AS t
  FROM (SELECT * FROM news_articles WHERE url IS NOT NULL QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1)
), mentions AS (
  SELECT unnest(list_distinct(list_filter(list_transform(ticker_sentiment, lambda e: e.ticker), lambda x: x IS NOT NULL))) AS ticker, t, overall_sentiment_score AS score
  FROM arts WHERE t IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS starts FROM mentions WINDOW w AS (PARTITION BY ticker ORDER BY t)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY t) AS run FROM marked
)
SELECT ticker, min(t) AS burst_start, max(t) AS burst_end, count(*) AS articles, avg(score) AS avg_score FROM runs GROUP BY ticker, run

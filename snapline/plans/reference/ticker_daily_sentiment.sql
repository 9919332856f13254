-- Per ticker and UTC day over distinct articles: count, mean score, relevance-weighted score.
WITH arts AS (
  SELECT * FROM news_articles WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1
), dated AS (
  SELECT url, ticker_sentiment,
         coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ)) END) AS t
  FROM arts
), el AS (
  SELECT url, CAST(t AS DATE) AS event_date, e.ticker AS ticker,
         CASE WHEN regexp_full_match(trim(e.ticker_sentiment_score), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(e.ticker_sentiment_score) AS DOUBLE) END AS score,
         CASE WHEN regexp_full_match(trim(e.relevance_score), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(e.relevance_score) AS DOUBLE) END AS rel
  FROM (SELECT url, t, unnest(ticker_sentiment) AS e FROM dated WHERE t IS NOT NULL)
)
SELECT ticker, event_date, count(DISTINCT url) AS articles, avg(score) AS avg_score,
       sum(score * rel) FILTER (WHERE score IS NOT NULL AND rel > 0) / sum(rel) FILTER (WHERE score IS NOT NULL AND rel > 0) AS weighted_score
FROM el GROUP BY ticker, event_date

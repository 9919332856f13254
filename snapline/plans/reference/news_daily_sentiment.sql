-- Per UTC day: distinct articles and their mean overall sentiment.
WITH arts AS (
  SELECT * FROM news_articles WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1
), dated AS (
  SELECT overall_sentiment_score,
         coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ)) END) AS t
  FROM arts
)
SELECT CAST(t AS DATE) AS event_date, count(*) AS articles, avg(overall_sentiment_score) AS avg_score
FROM dated WHERE t IS NOT NULL GROUP BY 1

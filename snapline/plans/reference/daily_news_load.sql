-- Daily pages' articles flattened to topic and ticker rows, unique on the null-safe key.
WITH pages AS (
  SELECT page_id, modified_at FROM news_pages
  WHERE path LIKE '%/news/daily/%' AND envelope_key IS NOT NULL
), arts AS (
  SELECT a.*, p.modified_at FROM news_articles a JOIN pages p USING (page_id)
), topic_rows AS (
  SELECT page_id, position, modified_at, title, url, time_published, summary, source, overall_sentiment_score,
         overall_sentiment_label, o AS ordinal, 'topic' AS type, t.topic AS topic, t.relevance_score AS topic_relevance_score,
         NULL::VARCHAR AS ticker, NULL::VARCHAR AS ticker_sentiment_score, NULL::VARCHAR AS ticker_sentiment_label
  FROM (SELECT *, unnest(topics) AS t, unnest(range(len(topics))) AS o FROM arts)
), ticker_rows AS (
  SELECT page_id, position, modified_at, title, url, time_published, summary, source, overall_sentiment_score,
         overall_sentiment_label, coalesce(len(topics), 0) + o AS ordinal, 'ticker' AS type, NULL AS topic, NULL AS topic_relevance_score,
         t.ticker AS ticker, t.ticker_sentiment_score AS ticker_sentiment_score, t.ticker_sentiment_label AS ticker_sentiment_label
  FROM (SELECT *, unnest(ticker_sentiment) AS t, unnest(range(len(ticker_sentiment))) AS o FROM arts)
), rows AS (
  SELECT page_id, position, modified_at, ordinal, title, url,
         coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ))) END) AS time_published,
         summary, source, overall_sentiment_score, overall_sentiment_label, type, topic, topic_relevance_score, ticker,
         CASE WHEN regexp_full_match(trim(ticker_sentiment_score), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(ticker_sentiment_score) AS DOUBLE) END AS ticker_sentiment_score,
         ticker_sentiment_label
  FROM (SELECT * FROM topic_rows UNION ALL SELECT * FROM ticker_rows)
)
SELECT title, url, time_published, summary, source, overall_sentiment_score, overall_sentiment_label, type, topic,
       topic_relevance_score, ticker, ticker_sentiment_score, ticker_sentiment_label
FROM rows
QUALIFY row_number() OVER (PARTITION BY url, time_published, type, topic, ticker
                           ORDER BY modified_at DESC, page_id DESC, position, ordinal) = 1

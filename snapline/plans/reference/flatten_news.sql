-- Topic rows then ticker rows of every article; element fields stay text.
WITH arts AS (
  SELECT *, coalesce(
           CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
           CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(time_published, '(Z|[+-]\d{2}:\d{2})$') THEN time_published ELSE time_published || 'Z' END AS TIMESTAMPTZ))) END) AS t
  FROM news_articles
)
SELECT item_id, CAST(o AS INTEGER) AS ordinal, title, url, t AS time_published, summary, source, overall_sentiment_score,
       overall_sentiment_label, 'topic' AS type, e.topic AS topic, e.relevance_score AS topic_relevance_score,
       NULL::VARCHAR AS ticker, NULL::VARCHAR AS ticker_sentiment_score, NULL::VARCHAR AS ticker_sentiment_label
FROM (SELECT *, unnest(topics) AS e, unnest(range(len(topics))) AS o FROM arts)
UNION ALL
SELECT item_id, CAST(coalesce(len(topics), 0) + o AS INTEGER), title, url, t, summary, source, overall_sentiment_score,
       overall_sentiment_label, 'ticker', NULL, NULL, e.ticker, e.ticker_sentiment_score, e.ticker_sentiment_label
FROM (SELECT *, unnest(ticker_sentiment) AS e, unnest(range(len(ticker_sentiment))) AS o FROM arts)

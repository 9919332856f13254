-- Daily pages' articles as export lines, raw text kept, duplicates kept.
WITH pages AS (
  SELECT page_id FROM news_pages WHERE path LIKE '%/news/daily/%' AND envelope_key IS NOT NULL
), arts AS (
  SELECT a.* FROM news_articles a JOIN pages USING (page_id)
)
SELECT page_id, position, CAST(o AS INTEGER) AS ordinal, title, url, time_published, summary, source, overall_sentiment_score,
       overall_sentiment_label, 'topic' AS type, e.topic AS topic, e.relevance_score AS topic_relevance_score,
       NULL::VARCHAR AS ticker, NULL::VARCHAR AS ticker_relevance_score, NULL::VARCHAR AS ticker_sentiment_score,
       NULL::VARCHAR AS ticker_sentiment_label
FROM (SELECT *, unnest(topics) AS e, unnest(range(len(topics))) AS o FROM arts)
UNION ALL
SELECT page_id, position, CAST(coalesce(len(topics), 0) + o AS INTEGER), title, url, time_published, summary, source,
       overall_sentiment_score, overall_sentiment_label, 'ticker', NULL, NULL, e.ticker, e.relevance_score,
       e.ticker_sentiment_score, e.ticker_sentiment_label
FROM (SELECT *, unnest(ticker_sentiment) AS e, unnest(range(len(ticker_sentiment))) AS o FROM arts)

-- Distinct articles mentioning each unordered pair of different tickers.
WITH arts AS (
  SELECT * FROM news_articles WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1
), t AS (
  SELECT DISTINCT url, e.ticker AS ticker FROM (SELECT url, unnest(ticker_sentiment) AS e FROM arts) WHERE e.ticker IS NOT NULL
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS articles
FROM t a JOIN t b ON a.url = b.url AND a.ticker < b.ticker
GROUP BY 1, 2

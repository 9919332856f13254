-- Articles naming every watchlist ticker, with the number of matching elements.
SELECT item_id, url,
       CAST(len(list_filter(ticker_sentiment, lambda e: e.ticker IN ('CRYPTO:ARX', 'FOREX:USD'))) AS INTEGER) AS match_count
FROM news_articles
WHERE len(list_filter(ticker_sentiment, lambda e: e.ticker = 'CRYPTO:ARX')) > 0
  AND len(list_filter(ticker_sentiment, lambda e: e.ticker = 'FOREX:USD')) > 0

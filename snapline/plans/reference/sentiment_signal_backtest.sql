-- Mean next-day return of coins by the band of the day's news sentiment about them.
WITH prices AS (
  SELECT * FROM ({{coin_prices_load}})
), carriers AS (
  SELECT 'CRYPTO:' || symbol AS ticker, price_date, coin_id, close FROM prices WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY market_cap DESC NULLS LAST, coin_id) = 1
), moves AS (
  SELECT s.event_date, s.avg_score AS signal, n.close / c.close - 1 AS next_return
  FROM ({{ticker_daily_sentiment}}) s
  JOIN carriers c ON c.ticker = s.ticker AND c.price_date = s.event_date
  JOIN prices n ON n.coin_id = c.coin_id AND n.price_date = s.event_date + 1
  WHERE s.avg_score IS NOT NULL AND c.close > 0 AND isfinite(c.close) AND n.close > 0 AND isfinite(n.close)
)
SELECT event_date,
       CASE WHEN signal <= -0.35 THEN 'Bearish' WHEN signal <= -0.15 THEN 'Somewhat-Bearish' WHEN signal < 0.15 THEN 'Neutral'
            WHEN signal < 0.35 THEN 'Somewhat-Bullish' ELSE 'Bullish' END AS band,
       count(*) AS coins, avg(next_return) AS mean_next_return
FROM moves GROUP BY ALL

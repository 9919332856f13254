-- Pearson correlation of the daily returns of every two coins with at least 30 common days.
WITH prices AS (
  SELECT coin_id, price_date, close FROM ({{coin_prices_load}}) WHERE close > 0 AND isfinite(close)
), returns AS (
  SELECT p.coin_id, p.price_date, p.close / q.close - 1 AS r
  FROM prices p JOIN prices q ON q.coin_id = p.coin_id AND q.price_date = p.price_date - 1
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.price_date = b.price_date AND a.coin_id < b.coin_id
GROUP BY ALL HAVING count(*) >= 30

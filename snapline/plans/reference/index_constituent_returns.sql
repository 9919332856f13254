-- Contribution of each index member at a day's last snapshot, its change, and the coin's own price return.
WITH members AS (
  SELECT coin_id, CAST(last_update AS DATE) AS event_date, weight * index_value / 100 AS contribution
  FROM ({{daily_index_load}}) WHERE last_update IS NOT NULL AND coin_id IS NOT NULL
  QUALIFY last_update = max(last_update) OVER (PARTITION BY CAST(last_update AS DATE))
), days AS (
  SELECT event_date, lag(event_date) OVER (ORDER BY event_date) AS prev_date FROM (SELECT DISTINCT event_date FROM members)
), prices AS (
  SELECT coin_id, price_date, close FROM ({{coin_prices_load}}) WHERE close > 0 AND isfinite(close)
)
SELECT m.coin_id, m.event_date, d.prev_date, m.contribution, m.contribution - b.contribution AS contribution_change,
       p.close / q.close - 1 AS price_return
FROM members m JOIN days d USING (event_date)
LEFT JOIN members b ON b.coin_id = m.coin_id AND b.event_date = d.prev_date
LEFT JOIN prices p ON p.coin_id = m.coin_id AND p.price_date = m.event_date
LEFT JOIN prices q ON q.coin_id = m.coin_id AND q.price_date = d.prev_date

-- One row per day over the index, the gauge, the news and the fund flows.
WITH levels AS (
  SELECT event_date, close AS index_close, close / nullif(lag(close) OVER (ORDER BY event_date), 0) - 1 AS index_return
  FROM ({{index_level_daily}})
), flows AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS event_date, totalNetInflow AS net_inflow, totalNetAssets AS net_assets
  FROM ({{daily_fund_totals_load}}) WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
)
SELECT event_date, index_close, index_return, gauge_value, gauge_label, articles, avg_score, net_inflow, net_assets
FROM levels FULL JOIN ({{news_vs_gauge_daily}}) USING (event_date) FULL JOIN flows USING (event_date)

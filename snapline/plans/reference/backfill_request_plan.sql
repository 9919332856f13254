-- Walks the missing days of each feed: every request starts at the first day that none before it covers.
WITH RECURSIVE gaps AS ({{feed_gap_report}}),
missing AS (SELECT feed, CAST(unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS DATE) AS day FROM gaps),
plan(feed, request_no, request_start) AS (
  SELECT feed, 1, min(day) FROM missing GROUP BY feed
  UNION ALL
  SELECT p.feed, p.request_no + 1, (SELECT min(m.day) FROM missing m WHERE m.feed = p.feed AND m.day > p.request_start + 9)
  FROM plan p WHERE EXISTS (SELECT 1 FROM missing m WHERE m.feed = p.feed AND m.day > p.request_start + 9)
)
SELECT p.feed, p.request_no, p.request_start, max(m.day) AS request_end, CAST(count(*) AS INT) AS missing_days
FROM plan p JOIN missing m ON m.feed = p.feed AND m.day BETWEEN p.request_start AND p.request_start + 9
GROUP BY ALL

-- Per UTC day: snapshots with a predecessor and their mean and greatest turnover.
WITH rows AS (
  SELECT doc_id, path, modified_at,
         unnest(data.constituents) AS c,
         unnest(range(len(data.constituents))) AS ordinal,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update
  FROM index_docs
  WHERE data IS NOT NULL AND status.error_code = '0'
), snaps AS (
  SELECT c.id AS coin_id, coalesce(c.weight, 0.0) AS w, last_update
  FROM rows WHERE last_update IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY last_update, c.id ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1
), inst AS (
  SELECT last_update, lag(last_update) OVER (ORDER BY last_update) AS prev FROM (SELECT DISTINCT last_update FROM snaps)
), pairs AS (
  SELECT i.last_update, abs(coalesce(a.w, 0) - coalesce(b.w, 0)) AS d
  FROM inst i
  JOIN (SELECT * FROM snaps) a ON a.last_update = i.last_update
  LEFT JOIN snaps b ON b.last_update = i.prev AND b.coin_id IS NOT DISTINCT FROM a.coin_id
  WHERE i.prev IS NOT NULL
  UNION ALL
  SELECT i.last_update, abs(b.w)
  FROM inst i JOIN snaps b ON b.last_update = i.prev
  WHERE NOT EXISTS (SELECT 1 FROM snaps a WHERE a.last_update = i.last_update AND a.coin_id IS NOT DISTINCT FROM b.coin_id)
), per_instant AS (
  SELECT last_update, sum(d) / 2 AS turnover FROM pairs GROUP BY 1
)
SELECT CAST(last_update AS DATE) AS event_date, count(*) AS snapshots, avg(turnover) AS avg_turnover, max(turnover) AS max_turnover
FROM per_instant GROUP BY 1

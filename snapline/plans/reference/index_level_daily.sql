-- Daily open, high, low and close of the index level.
WITH snaps AS (
  SELECT data.value AS value,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS instant,
         modified_at, path, doc_id
  FROM index_docs
  WHERE data IS NOT NULL AND status.error_code = '0' AND data.value IS NOT NULL
), one AS (
  SELECT * FROM snaps WHERE instant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY instant ORDER BY modified_at DESC, path DESC, doc_id DESC) = 1
)
SELECT CAST(instant AS DATE) AS event_date, arg_min(value, instant) AS open, max(value) AS high,
       min(value) AS low, arg_max(value, instant) AS close, count(*) AS snapshots
FROM one GROUP BY 1

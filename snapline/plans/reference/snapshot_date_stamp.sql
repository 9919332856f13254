-- Run date from the file name beside event and landing dates.
WITH d AS (
  SELECT doc_id, modified_at,
         TRY_CAST(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), 'index_daily_(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS snapshot_date,
         CAST(CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ)) END AS DATE) AS event_date
  FROM index_docs
)
SELECT doc_id, snapshot_date, event_date, CAST(timezone('UTC', modified_at) AS DATE) AS landing_date,
       CAST(CAST(timezone('UTC', modified_at) AS DATE) - event_date AS INTEGER) AS lag_days
FROM d

-- Landings per snapshot day, late ones and the worst delay.
WITH d AS (
  SELECT modified_at,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS instant
  FROM index_docs
), delays AS (
  SELECT instant, epoch_us(timezone('UTC', modified_at)) - epoch_us(instant) AS us FROM d WHERE instant IS NOT NULL
)
SELECT CAST(instant AS DATE) AS event_date, count(*) AS landings, count(*) FILTER (WHERE us > 3600000000) AS late,
       CAST(trunc(max(us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY 1

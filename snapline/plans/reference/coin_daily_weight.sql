-- Per coin and UTC day: snapshots and average, least and greatest weight.
WITH rows AS (
  SELECT doc_id, path, modified_at,
         unnest(data.constituents) AS c,
         unnest(range(len(data.constituents))) AS ordinal,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update
  FROM index_docs
  WHERE data IS NOT NULL AND status.error_code = '0'
), base AS (
  SELECT c.id AS coin_id, c.weight AS weight, last_update
  FROM rows
  QUALIFY row_number() OVER (PARTITION BY last_update, c.id ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1
)
SELECT coin_id, CAST(last_update AS DATE) AS event_date, count(*) AS snapshots,
       avg(weight) AS avg_weight, min(weight) AS min_weight, max(weight) AS max_weight
FROM base WHERE last_update IS NOT NULL
GROUP BY 1, 2

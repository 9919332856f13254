-- Weight moves above one point between consecutive snapshot instants.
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
), snaps AS (
  SELECT * FROM base WHERE last_update IS NOT NULL
), inst AS (
  SELECT last_update, lag(last_update) OVER (ORDER BY last_update) AS prev
  FROM (SELECT DISTINCT last_update FROM snaps)
)
SELECT s.coin_id, s.last_update, s.weight, p.weight AS prev_weight, s.weight - p.weight AS delta
FROM snaps s
JOIN inst i ON i.last_update = s.last_update
LEFT JOIN snaps p ON p.coin_id IS NOT DISTINCT FROM s.coin_id AND p.last_update = i.prev
WHERE abs(s.weight - p.weight) > 1.0

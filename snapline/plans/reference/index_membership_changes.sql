-- Coins entering and leaving between consecutive snapshot instants.
WITH rows AS (
  SELECT doc_id, path, modified_at,
         unnest(data.constituents) AS c,
         unnest(range(len(data.constituents))) AS ordinal,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update
  FROM index_docs
  WHERE data IS NOT NULL AND status.error_code = '0'
), snaps AS (
  SELECT DISTINCT c.id AS coin_id, last_update FROM rows WHERE last_update IS NOT NULL
), inst AS (
  SELECT last_update, lag(last_update) OVER (ORDER BY last_update) AS prev
  FROM (SELECT DISTINCT last_update FROM snaps)
)
SELECT i.last_update, s.coin_id, 'enter' AS change
FROM inst i JOIN snaps s ON s.last_update = i.last_update
WHERE i.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM snaps p WHERE p.last_update = i.prev AND p.coin_id IS NOT DISTINCT FROM s.coin_id)
UNION ALL
SELECT i.last_update, p.coin_id, 'exit' AS change
FROM inst i JOIN snaps p ON p.last_update = i.prev
WHERE NOT EXISTS (SELECT 1 FROM snaps s WHERE s.last_update = i.last_update AND s.coin_id IS NOT DISTINCT FROM p.coin_id)

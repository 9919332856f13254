-- Daily and backfill constituents in one series; for a shared key the daily row wins.
WITH drows AS (
  SELECT doc_id, path, modified_at,
         unnest(data.constituents) AS c,
         unnest(range(len(data.constituents))) AS ordinal,
         data.value AS index_value,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update
  FROM index_docs
  WHERE data IS NOT NULL AND status.error_code = '0'
), daily AS (
  SELECT c.id AS coin_id, c.name AS coin_name, c.symbol AS symbol, c.weight AS weight, c.url AS url, index_value, last_update
  FROM drows
  QUALIFY row_number() OVER (PARTITION BY last_update, c.id ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1
), snaps AS (
  SELECT doc_id, path, modified_at, unnest(data) AS s, unnest(range(len(data))) AS entry FROM index_history_docs
), brows AS (
  SELECT doc_id, path, modified_at, entry, s.value AS index_value,
         CASE WHEN regexp_full_match(s.update_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(s.update_time, '(Z|[+-]\d{2}:\d{2})$') THEN s.update_time ELSE s.update_time || 'Z' END AS TIMESTAMPTZ))) END AS last_update,
         unnest(s.constituents) AS c, unnest(range(len(s.constituents))) AS ordinal
  FROM snaps
), backfill AS (
  SELECT c.id AS coin_id, c.name AS coin_name, c.symbol AS symbol, c.weight AS weight, c.url AS url, index_value, last_update
  FROM brows
  QUALIFY row_number() OVER (PARTITION BY last_update, c.id ORDER BY modified_at DESC, path DESC, doc_id DESC, entry, ordinal) = 1
)
SELECT *, 'daily' AS origin FROM daily
UNION ALL
SELECT b.*, 'backfill' FROM backfill b
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.last_update IS NOT DISTINCT FROM b.last_update AND d.coin_id IS NOT DISTINCT FROM b.coin_id)

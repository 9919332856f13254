-- Backfill runs as constituents, unique on (last_update, coin_id), latest landing then array order.
WITH snaps AS (
  SELECT doc_id, path, modified_at, unnest(data) AS s, unnest(range(len(data))) AS entry FROM index_history_docs
), rows AS (
  SELECT doc_id, path, modified_at, entry, s.value AS index_value,
         CASE WHEN regexp_full_match(s.update_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(s.update_time, '(Z|[+-]\d{2}:\d{2})$') THEN s.update_time ELSE s.update_time || 'Z' END AS TIMESTAMPTZ))) END AS last_update,
         unnest(s.constituents) AS c, unnest(range(len(s.constituents))) AS ordinal
  FROM snaps
)
SELECT c.id AS coin_id, c.name AS coin_name, c.symbol AS symbol, c.weight AS weight, c.url AS url, index_value, last_update
FROM rows
QUALIFY row_number() OVER (PARTITION BY last_update, c.id ORDER BY modified_at DESC, path DESC, doc_id DESC, entry, ordinal) = 1

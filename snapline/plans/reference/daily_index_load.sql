-- Index constituents: accepted documents, one row per constituent, unique on (last_update, coin_id),
-- the latest landing winning, then the first element in array order.
WITH rows AS (
  SELECT doc_id, path, modified_at,
         unnest(data.constituents) AS c,
         unnest(range(len(data.constituents))) AS ordinal,
         data.value AS index_value,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update
  FROM index_docs
  WHERE data IS NOT NULL AND status.error_code = '0'
)
SELECT c.id AS coin_id, c.name AS coin_name, c.symbol AS symbol, c.weight AS weight, c.url AS url,
       index_value, last_update
FROM rows
QUALIFY row_number() OVER (PARTITION BY last_update, c.id ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1

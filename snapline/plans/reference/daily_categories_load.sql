-- Category records of accepted listings, unique on (id, last_updated), latest landing then array order.
WITH rows AS (
  SELECT doc_id, path, modified_at, unnest(data) AS e, unnest(range(len(data))) AS ordinal
  FROM category_docs WHERE data IS NOT NULL AND status.error_code = '0'
), typed AS (
  SELECT doc_id, path, modified_at, ordinal, e.id AS id, e.name AS name, e.title AS title, e.description AS description,
         e.num_tokens AS num_tokens, e.avg_price_change AS avg_price_change, e.market_cap AS market_cap, e.volume AS volume,
         CASE WHEN regexp_full_match(e.last_updated, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(e.last_updated, '(Z|[+-]\d{2}:\d{2})$') THEN e.last_updated ELSE e.last_updated || 'Z' END AS TIMESTAMPTZ))) END AS last_updated,
         e.market_cap_change AS market_cap_change, e.volume_change AS volume_change
  FROM rows
)
SELECT id, name, title, description, num_tokens, avg_price_change, market_cap, volume, last_updated, market_cap_change, volume_change
FROM typed
QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1

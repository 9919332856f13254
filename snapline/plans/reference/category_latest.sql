-- Each category's record from the newest valid listing containing it, and how many listings name it.
WITH rows AS (
  SELECT doc_id, path, modified_at, unnest(data) AS e, unnest(range(len(data))) AS ordinal
  FROM category_docs WHERE data IS NOT NULL AND status.error_code = '0'
), best AS (
  SELECT e.id AS id, e.name AS name, e.num_tokens AS num_tokens, e.market_cap AS market_cap, e.volume AS volume,
         CASE WHEN regexp_full_match(e.last_updated, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(e.last_updated, '(Z|[+-]\d{2}:\d{2})$') THEN e.last_updated ELSE e.last_updated || 'Z' END AS TIMESTAMPTZ))) END AS last_updated
  FROM rows
  QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1
), seen AS (
  SELECT e.id AS id, count(DISTINCT doc_id) AS seen_in FROM rows GROUP BY 1
)
SELECT b.id, b.name, b.num_tokens, b.market_cap, b.volume, b.last_updated, s.seen_in
FROM best b JOIN seen s ON s.id IS NOT DISTINCT FROM b.id

-- Market-cap growth of each category from its first to its last observation.
WITH rows AS (
  SELECT doc_id, path, modified_at, unnest(data) AS e, unnest(range(len(data))) AS ordinal
  FROM category_docs WHERE data IS NOT NULL AND status.error_code = '0'
), typed AS (
  SELECT doc_id, path, modified_at, ordinal, e.id AS id, e.market_cap AS market_cap,
         CASE WHEN regexp_full_match(e.last_updated, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(e.last_updated, '(Z|[+-]\d{2}:\d{2})$') THEN e.last_updated ELSE e.last_updated || 'Z' END AS TIMESTAMPTZ))) END AS last_updated
  FROM rows
), obs AS (
  SELECT id, market_cap, last_updated FROM typed
  QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1
), agg AS (
  SELECT id, min(last_updated) AS first_seen, max(last_updated) AS last_seen,
         arg_min_null(market_cap, last_updated) AS first_market_cap, arg_max_null(market_cap, last_updated) AS last_market_cap
  FROM obs WHERE last_updated IS NOT NULL GROUP BY id
)
SELECT *, CASE WHEN first_market_cap IS NOT NULL AND last_market_cap IS NOT NULL AND first_market_cap <> 0
               THEN last_market_cap / first_market_cap - 1 END AS growth
FROM agg

-- Daily closing prices: accepted documents, unique on (coin_id, price_date), the latest landing winning.
WITH quotes AS (
  SELECT doc_id, path, modified_at, data.id AS coin_id, data.symbol AS symbol, unnest(data.quotes) AS q,
         unnest(range(len(data.quotes))) AS ordinal
  FROM price_docs WHERE data IS NOT NULL AND status.error_code = '0'
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(q.time_close, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                 THEN CAST(timezone('UTC', try_cast(CASE WHEN regexp_matches(q.time_close, '(Z|[+-]\d{2}:\d{2})$') THEN q.time_close ELSE q.time_close || 'Z' END AS TIMESTAMPTZ)) AS DATE) END AS price_date
  FROM quotes
)
SELECT coin_id, symbol, price_date, q.close AS close, q.volume AS volume, q.market_cap AS market_cap FROM dated
WHERE coin_id IS NOT NULL AND price_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id, price_date ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1

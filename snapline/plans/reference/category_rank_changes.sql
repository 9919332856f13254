-- Market-cap rank of each category in every valid listing and its move since its previous listing.
WITH rows AS (
  SELECT doc_id, path, modified_at, unnest(data) AS e, unnest(range(len(data))) AS ordinal
  FROM category_docs WHERE data IS NOT NULL AND status.error_code = '0'
), firsts AS (
  SELECT doc_id, path, modified_at, e.id AS id, e.market_cap AS market_cap FROM rows
  QUALIFY row_number() OVER (PARTITION BY doc_id, e.id ORDER BY ordinal) = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY market_cap DESC NULLS LAST, id ASC) AS INTEGER) AS rank
  FROM firsts
), moved AS (
  SELECT *, lag(rank) OVER (PARTITION BY id ORDER BY modified_at, path, doc_id) AS prev_rank FROM ranked
)
SELECT doc_id, id, modified_at, rank, prev_rank, prev_rank - rank AS rank_change FROM moved

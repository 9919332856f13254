-- The history of the newest fund landing with data, one row per date text (first in array order).
WITH newest AS (
  SELECT * FROM fund_docs WHERE data IS NOT NULL ORDER BY modified_at DESC, doc_id DESC LIMIT 1
), rows AS (
  SELECT unnest(data) AS e, unnest(range(len(data))) AS ordinal FROM newest
)
SELECT e.date AS date, e.totalNetInflow AS totalNetInflow, e.totalValueTraded AS totalValueTraded,
       e.totalNetAssets AS totalNetAssets, e.cumNetInflow AS cumNetInflow
FROM rows
QUALIFY row_number() OVER (PARTITION BY e.date ORDER BY ordinal) = 1

-- Reported cumulative net inflow against the running sum of daily net inflows.
WITH newest AS (
  SELECT * FROM fund_docs WHERE data IS NOT NULL ORDER BY modified_at DESC, doc_id DESC LIMIT 1
), rows AS (
  SELECT e.date AS date_text, e.totalNetInflow AS totalNetInflow, e.cumNetInflow AS cumNetInflow
  FROM (SELECT unnest(data) AS e, unnest(range(len(data))) AS ordinal FROM newest)
  QUALIFY row_number() OVER (PARTITION BY e.date ORDER BY ordinal) = 1
), dated AS (
  SELECT try_strptime(date_text, '%Y-%m-%d')::DATE AS date, totalNetInflow, cumNetInflow FROM rows
)
SELECT date, totalNetInflow,
       sum(totalNetInflow) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum,
       cumNetInflow,
       cumNetInflow - sum(totalNetInflow) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS diff
FROM dated WHERE date IS NOT NULL

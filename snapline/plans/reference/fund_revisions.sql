-- Dates whose reported net inflow changed between landings.
WITH el AS (
  SELECT doc_id, modified_at, unnest(data) AS e, unnest(range(len(data))) AS ordinal FROM fund_docs
), per_doc AS (
  SELECT e.date AS date, doc_id, modified_at, e.totalNetInflow AS v FROM el
  QUALIFY row_number() OVER (PARTITION BY e.date, doc_id ORDER BY ordinal) = 1
)
SELECT date, count(DISTINCT v) AS versions,
       arg_min_null(v, (modified_at, doc_id)) AS first_value, arg_max_null(v, (modified_at, doc_id)) AS final_value
FROM per_doc GROUP BY date HAVING count(DISTINCT v) >= 2

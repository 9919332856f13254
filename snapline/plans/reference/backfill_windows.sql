-- Nine-day request windows covering each backfill run, sharing endpoints.
WITH span AS (
  SELECT doc_id, min(d) AS start_day, max(d) AS end_day
  FROM (
    SELECT doc_id,
           CAST(CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)) END AS DATE) AS d
    FROM (SELECT doc_id, unnest(data).update_time AS t FROM index_history_docs)
  ) WHERE d IS NOT NULL GROUP BY doc_id
), w AS (
  SELECT doc_id, end_day, unnest(range(0, CAST(end_day - start_day AS BIGINT), 9)) AS k, start_day FROM span
)
SELECT doc_id, CAST(k // 9 + 1 AS INTEGER) AS window_no, CAST(start_day + CAST(k AS INTEGER) AS DATE) AS window_start,
       CAST(least(start_day + CAST(k AS INTEGER) + 9, end_day) AS DATE) AS window_end
FROM w

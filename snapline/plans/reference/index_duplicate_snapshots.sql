-- Instants landed more than once.
WITH d AS (
  SELECT modified_at,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update,
         list_sort(list_distinct(coalesce(list_transform(data.constituents, lambda c: c.id), []))) AS ids
  FROM index_docs WHERE data IS NOT NULL
)
SELECT last_update, count(*) AS landings, min(modified_at) AS first_landed, max(modified_at) AS last_landed,
       count(DISTINCT ids) = 1 AS same_members
FROM d WHERE last_update IS NOT NULL GROUP BY last_update HAVING count(*) >= 2

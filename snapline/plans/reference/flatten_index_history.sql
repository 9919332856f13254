-- One row per constituent of each snapshot of each backfill run; repeats stay.
WITH snaps AS (
  SELECT doc_id, unnest(data) AS s, unnest(range(len(data))) AS entry FROM index_history_docs
), rows AS (
  SELECT doc_id, entry, s.value AS index_value, s.update_time AS t,
         unnest(s.constituents) AS c, unnest(range(len(s.constituents))) AS ordinal
  FROM snaps
)
SELECT doc_id, CAST(entry AS INTEGER) AS entry, CAST(ordinal AS INTEGER) AS ordinal, c.id AS id, c.name AS name,
       c.symbol AS symbol, c.url AS url, c.weight AS weight, index_value,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
            THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ))) END AS last_update
FROM rows

-- One lake row per constituent of each snapshot with data.
SELECT doc_id, CAST(ordinal AS INTEGER) AS ordinal, c.id AS id, c.name AS name, c.symbol AS symbol, c.url AS url,
       c.weight AS weight, index_value, percent_change_24h, last_update
FROM (
  SELECT doc_id, unnest(data.constituents) AS c, unnest(range(len(data.constituents))) AS ordinal,
         data.value AS index_value, data.value_24h_percentage_change AS percent_change_24h,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update
  FROM index_docs WHERE data IS NOT NULL
)

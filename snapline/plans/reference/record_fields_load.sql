-- Every field that the loadable gauge and asset records carry, with the kinds of its values.
WITH docs AS (
  SELECT 'gauge' AS feed, doc_id, modified_at, body FROM gauge_docs UNION ALL SELECT 'assets', doc_id, modified_at, body FROM asset_docs
), ok AS (
  SELECT * FROM docs ANTI JOIN ({{validate_payload_shape}}) USING (feed, doc_id)
), records AS (
  SELECT feed, modified_at,
         unnest(CASE WHEN feed = 'assets' THEN json_extract(body, '$.data.*')
                     WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') ELSE [json_extract(body, '$.data')] END) AS r
  FROM ok
), fields AS (
  SELECT feed, modified_at, r, unnest(list_distinct(json_keys(r))) AS field FROM records WHERE json_type(r) = 'OBJECT'
), kinds AS (
  SELECT *, json_type(r, '$."' || field || '"') AS t FROM fields
), named AS (
  SELECT *, CASE WHEN t IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(t) WHEN t = 'VARCHAR' THEN 'string' WHEN t <> 'NULL' THEN 'number' END AS kind FROM kinds
)
SELECT feed, field, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS types, count(*) AS records, count(kind) AS filled,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM named GROUP BY feed, field

-- Every backfill constituent with the list of its missing fields.
WITH snaps AS (
  SELECT doc_id, unnest(data) AS s, unnest(range(len(data))) AS entry FROM index_history_docs
), rows AS (
  SELECT doc_id, entry, unnest(s.constituents) AS c, unnest(range(len(s.constituents))) AS ordinal FROM snaps
)
SELECT doc_id, CAST(entry AS INTEGER) AS entry, CAST(ordinal AS INTEGER) AS ordinal, c.id AS id,
       list_filter([CASE WHEN c.name IS NULL THEN 'name' END, CASE WHEN c.symbol IS NULL THEN 'symbol' END], lambda x: x IS NOT NULL) AS missing
FROM rows

-- One raw record per listed category.
SELECT doc_id, CAST(ordinal AS INTEGER) AS ordinal, e.id AS id, e.name AS name, e.title AS title, e.description AS description,
       e.num_tokens AS num_tokens, e.avg_price_change AS avg_price_change, e.market_cap AS market_cap, e.volume AS volume,
       e.last_updated AS last_updated, e.market_cap_change AS market_cap_change, e.volume_change AS volume_change
FROM (SELECT doc_id, unnest(data) AS e, unnest(range(len(data))) AS ordinal FROM category_docs)

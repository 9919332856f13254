-- Every distinct raw event-time text and its UTC instant.
WITH raw AS (
  SELECT data.last_update AS raw FROM index_docs
  UNION SELECT unnest(data).update_time FROM index_history_docs
  UNION SELECT unnest(data).last_updated FROM category_docs
  UNION SELECT time_published FROM news_articles
), parsed AS (
  SELECT raw, coalesce(
           CASE WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(raw, '(Z|[+-]\d{2}:\d{2})$') THEN raw ELSE raw || 'Z' END AS TIMESTAMPTZ))) END,
           CASE WHEN regexp_full_match(raw, '\d{8}T\d{6}') THEN try_strptime(raw, '%Y%m%dT%H%M%S') END) AS parsed
  FROM raw WHERE raw IS NOT NULL
)
SELECT raw, parsed, parsed IS NOT NULL AS ok FROM parsed

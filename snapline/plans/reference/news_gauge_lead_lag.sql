-- Rolling 30-pair correlation of daily news sentiment with the next day's gauge value.
WITH valid AS (
  SELECT doc_id, path, modified_at, CASE WHEN json_valid(body) THEN body END AS body FROM gauge_docs
), docs AS (
  SELECT doc_id, path, modified_at, body FROM valid
  WHERE json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') IN ('OBJECT', 'ARRAY')
    AND coalesce(json_extract_string(body, '$.status.error_code'), '0') = '0'
), recs AS (
  SELECT doc_id, path, modified_at, 0 AS ordinal, json_extract(body, '$.data') AS r
  FROM docs WHERE json_type(body, '$.data') = 'OBJECT'
  UNION ALL
  SELECT doc_id, path, modified_at,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS ordinal,
         unnest(json_extract(body, '$.data[*]')) AS r
  FROM docs WHERE json_type(body, '$.data') = 'ARRAY'
), typed AS (
  SELECT doc_id, path, modified_at, ordinal,
         CASE WHEN json_type(r, '$.value') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(r, '$.value') AS INTEGER) END AS value,
         json_extract_string(r, '$.value_classification') AS value_classification,
         CASE WHEN json_extract_string(r, '$.update_time') IS NOT NULL THEN
                CASE WHEN regexp_full_match(json_extract_string(r, '$.update_time'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                     THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(r, '$.update_time'), '(Z|[+-]\d{2}:\d{2})$') THEN json_extract_string(r, '$.update_time') ELSE json_extract_string(r, '$.update_time') || 'Z' END AS TIMESTAMPTZ))) END
              WHEN regexp_full_match(json_extract_string(r, '$.timestamp'), '-?\d{1,12}')
                THEN timezone('UTC', to_timestamp(CAST(json_extract_string(r, '$.timestamp') AS BIGINT)))
         END AS update_time
  FROM recs
), readings AS (
  SELECT value, update_time FROM typed
  WHERE update_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY update_time ORDER BY modified_at DESC, path DESC, doc_id DESC, ordinal) = 1
), gauge AS (
  SELECT CAST(update_time AS DATE) - 1 AS event_date, arg_max_null(value, update_time) AS next_gauge_value
  FROM readings WHERE value IS NOT NULL GROUP BY CAST(update_time AS DATE)
), arts AS (
  SELECT * FROM news_articles WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1
), news AS (
  SELECT CAST(t AS DATE) AS event_date, avg(overall_sentiment_score) AS avg_score
  FROM (SELECT overall_sentiment_score,
               coalesce(
                 CASE WHEN regexp_full_match(time_published, '\d{8}T\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
                 CASE WHEN regexp_full_match(time_published, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                      THEN timezone('UTC', try_cast(time_published AS TIMESTAMPTZ)) END) AS t
        FROM arts)
  WHERE t IS NOT NULL GROUP BY 1
), pairs AS (
  SELECT n.event_date, n.avg_score, g.next_gauge_value FROM news n JOIN gauge g USING (event_date)
  WHERE n.avg_score IS NOT NULL
), rolled AS (
  SELECT *, count(*) OVER w AS pairs, corr(avg_score, CAST(next_gauge_value AS DOUBLE)) OVER w AS r
  FROM pairs WINDOW w AS (ORDER BY event_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT event_date, avg_score, next_gauge_value, pairs, CASE WHEN pairs >= 2 AND NOT isnan(r) THEN r END AS correlation
FROM rolled

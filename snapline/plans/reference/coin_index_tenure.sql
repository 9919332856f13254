-- Runs of consecutive snapshot days (days without snapshots skipped) on which a coin is a member.
WITH rows AS (
  SELECT doc_id, path, modified_at,
         unnest(data.constituents) AS c,
         CASE WHEN regexp_full_match(data.last_update, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN date_trunc('millisecond', timezone('UTC', try_cast(CASE WHEN regexp_matches(data.last_update, '(Z|[+-]\d{2}:\d{2})$') THEN data.last_update ELSE data.last_update || 'Z' END AS TIMESTAMPTZ))) END AS last_update
  FROM index_docs
  WHERE data IS NOT NULL AND status.error_code = '0'
), member_days AS (
  SELECT DISTINCT c.id AS coin_id, CAST(last_update AS DATE) AS day FROM rows WHERE last_update IS NOT NULL
), days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS day_no FROM (SELECT DISTINCT day FROM member_days)
), runs AS (
  SELECT m.coin_id, m.day, d.day_no - row_number() OVER (PARTITION BY m.coin_id ORDER BY m.day) AS grp
  FROM member_days m JOIN days d USING (day)
)
SELECT coin_id, min(day) AS run_start, max(day) AS run_end, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY coin_id, grp

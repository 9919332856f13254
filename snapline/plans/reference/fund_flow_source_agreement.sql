-- Per trading day, net inflow by source in US$ millions and the spread between sources.
WITH lines AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS line FROM fund_flow_csv
), header AS (
  SELECT path, list_transform(string_split(line, ','), lambda h: trim(h)) AS names FROM lines WHERE line_no = 1
), body AS (
  SELECT path, line_no,
         regexp_replace(
           regexp_replace(regexp_replace(regexp_replace(line, '"([^"]*?),([^"]*)"', '"\1\2"', 'g'),
                                         '"([^"]*?),([^"]*)"', '"\1\2"', 'g'),
                          '"([^"]*?),([^"]*)"', '"\1\2"', 'g'),
           '"([^"]*)"', '\1', 'g') AS line
  FROM lines WHERE line_no > 1 AND trim(line) <> ''
), fields AS (
  SELECT b.path, string_split(b.line, ',') AS f, h.names FROM body b JOIN header h USING (path)
), wide AS (
  SELECT path,
         CAST(try_strptime(trim(f[list_position(names, 'Date')]), '%d %b %Y') AS DATE) AS Date,
         TRY_CAST(nullif(trim(f[list_position(names, 'ZBTC')]), '-') AS DECIMAL(18,1)) AS ZBTC,
         TRY_CAST(nullif(trim(f[list_position(names, 'QBIT')]), '-') AS DECIMAL(18,1)) AS QBIT,
         TRY_CAST(nullif(trim(f[list_position(names, 'NBTF')]), '-') AS DECIMAL(18,1)) AS NBTF,
         TRY_CAST(nullif(trim(f[list_position(names, 'ARBX')]), '-') AS DECIMAL(18,1)) AS ARBX,
         TRY_CAST(nullif(trim(f[list_position(names, 'HLDX')]), '-') AS DECIMAL(18,1)) AS HLDX,
         TRY_CAST(nullif(trim(f[list_position(names, 'MNTB')]), '-') AS DECIMAL(18,1)) AS MNTB,
         TRY_CAST(nullif(trim(f[list_position(names, 'CRST')]), '-') AS DECIMAL(18,1)) AS CRST,
         TRY_CAST(nullif(trim(f[list_position(names, 'VLTB')]), '-') AS DECIMAL(18,1)) AS VLTB,
         TRY_CAST(nullif(trim(f[list_position(names, 'OBTC')]), '-') AS DECIMAL(18,1)) AS OBTC,
         TRY_CAST(nullif(trim(f[list_position(names, 'PBTC')]), '-') AS DECIMAL(18,1)) AS PBTC,
         TRY_CAST(nullif(trim(f[list_position(names, 'XBTW')]), '-') AS DECIMAL(18,1)) AS XBTW,
         TRY_CAST(nullif(trim(f[list_position(names, 'Total')]), '-') AS DECIMAL(18,1)) AS Total
  FROM fields
), provider AS (
  SELECT try_strptime(e.date, '%Y-%m-%d')::DATE AS date, e.totalNetInflow / 1e6 AS provider_total
  FROM (SELECT unnest(data) AS e, unnest(range(len(data))) AS ordinal
        FROM (SELECT * FROM fund_docs WHERE data IS NOT NULL ORDER BY modified_at DESC, doc_id DESC LIMIT 1))
  WHERE try_strptime(e.date, '%Y-%m-%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.date ORDER BY ordinal) = 1
), csv AS (
  SELECT Date AS date, Total AS csv_total FROM wide WHERE Date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Date ORDER BY TRY_CAST(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), 'etf_flows_(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) DESC NULLS LAST, path DESC) = 1
), page_rows AS (
  SELECT url, fetched_at, unnest(regexp_extract_all(regexp_extract(html, '(?is)<tbody[^>]*>(.*?)</tbody\s*>', 1), '(?is)<tr[^>]*>(.*?)</tr\s*>', 1)) AS tr,
         unnest(range(len(regexp_extract_all(regexp_extract(html, '(?is)<tbody[^>]*>(.*?)</tbody\s*>', 1), '(?is)<tr[^>]*>(.*?)</tr\s*>', 1)))) AS row_no
  FROM fund_flow_html
), cells AS (
  SELECT url, fetched_at, row_no,
         list_transform(regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td\s*>', 1),
                        lambda c: trim(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&amp;', '&'))) AS c
  FROM page_rows
), with_cells AS (
  SELECT * FROM cells WHERE len(c) > 0
), headed AS (
  SELECT w.*, first(c ORDER BY row_no) OVER (PARTITION BY url, fetched_at) AS names,
         row_number() OVER (PARTITION BY url, fetched_at ORDER BY row_no) AS r
  FROM with_cells w
), page_totals AS (
  SELECT url, fetched_at,
         CAST(try_strptime(c[list_position(names, 'Date')], '%d %b %Y') AS DATE) AS date,
         replace(c[list_position(names, 'Total')], ',', '') AS t
  FROM headed WHERE r > 1
), pages AS (
  SELECT date,
         CASE WHEN t = '-' OR t = '' THEN NULL
              WHEN t LIKE '(%)' THEN TRY_CAST('-' || trim(substr(t, 2, len(t) - 2)) AS DECIMAL(18,1))
              ELSE TRY_CAST(t AS DECIMAL(18,1)) END AS page_total
  FROM page_totals WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, url DESC) = 1
), joined AS (
  SELECT coalesce(p.date, c.date, g.date) AS date, p.provider_total, c.csv_total, g.page_total
  FROM provider p FULL OUTER JOIN csv c ON p.date = c.date
  FULL OUTER JOIN pages g ON g.date = coalesce(p.date, c.date)
)
SELECT date, provider_total, csv_total, page_total,
       CASE WHEN len(list_filter([provider_total, CAST(csv_total AS DOUBLE), CAST(page_total AS DOUBLE)], lambda x: x IS NOT NULL)) >= 2
            THEN list_max(list_filter([provider_total, CAST(csv_total AS DOUBLE), CAST(page_total AS DOUBLE)], lambda x: x IS NOT NULL))
               - list_min(list_filter([provider_total, CAST(csv_total AS DOUBLE), CAST(page_total AS DOUBLE)], lambda x: x IS NOT NULL)) END AS spread
FROM joined

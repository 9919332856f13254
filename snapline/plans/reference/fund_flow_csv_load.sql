-- Per-fund CSV exports as a typed wide table, fields matched by header name.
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
)
SELECT * FROM wide

-- The feed symbol of every master row: exact, trimmed, or by the plain symbol without exchange suffix.
WITH symbols AS (SELECT DISTINCT symbol AS s FROM bar_feed),
master AS (
  SELECT row_number() OVER () - 1 AS row_no, YahooSymbolClean AS y, regexp_replace(YahooSymbolClean, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t,
         regexp_replace(symbol, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS p
  FROM companies),
candidates AS (
  SELECT row_no, y, t, (SELECT list(s) FROM symbols WHERE regexp_replace(s, '[.][^.]*$', '') = p AND p <> '') AS c FROM master),
judged AS (
  SELECT row_no, y, t, c, CASE WHEN y IN (SELECT s FROM symbols) THEN 'exact' WHEN t IN (SELECT s FROM symbols) THEN 'trimmed'
                               WHEN t <> '' OR c IS NULL THEN 'none' WHEN len(c) = 1 THEN 'base' ELSE 'ambiguous' END AS method
  FROM candidates)
SELECT row_no, CASE method WHEN 'exact' THEN y WHEN 'trimmed' THEN t WHEN 'base' THEN c[1] END AS feed_symbol, method FROM judged

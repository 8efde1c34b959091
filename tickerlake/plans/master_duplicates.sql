-- Trimmed tickers on two or more master rows, with the number of distinct trimmed names.
WITH t AS (
  SELECT nullif(regexp_replace(YahooSymbolClean, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS ticker,
         regexp_replace(companyName, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS name
  FROM companies)
SELECT ticker, count(*) AS rows, count(DISTINCT name) AS names
FROM t WHERE ticker IS NOT NULL GROUP BY ticker HAVING count(*) >= 2

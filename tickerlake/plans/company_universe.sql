-- One clean row per symbol of the latest run of the latest snapshot date (first row in file order).
WITH arch AS (SELECT *, row_number() OVER () AS row_no FROM snapshot_archive),
top AS (SELECT snapshot_date, run_ts FROM arch ORDER BY snapshot_date DESC, run_ts DESC LIMIT 1),
clean AS (
  SELECT row_no,
         CASE WHEN YahooSymbolClean IS NULL OR YahooSymbolClean = '' THEN NULL
              ELSE nullif(regexp_replace(YahooSymbolClean, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') END AS symbol,
         nullif(regexp_replace(companyName, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS company_name, CAST(NULL AS VARCHAR) AS exchange,
         coalesce(nullif(regexp_replace(country_original, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(country_current, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '')) AS country,
         nullif(regexp_replace(main_industry, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS industry,
         monthly_pct_change, pct_change_3mo, CAST(NULL AS DOUBLE) AS pct_change_6mo, pct_change_ytd, pct_change_1yr,
         CAST(NULL AS DOUBLE) AS pct_change_5yr
  FROM arch JOIN top USING (snapshot_date, run_ts)),
universe AS (
  SELECT * EXCLUDE (row_no, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY row_no) AS rn FROM clean WHERE symbol IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM universe

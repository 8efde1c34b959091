-- Price-earnings ratio, dividend yield and beta of every company beside those of its industry.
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
  WHERE rn = 1),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, longName DESC NULLS LAST,
             shortName DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, country DESC NULLS LAST,
             currency DESC NULLS LAST, exchange DESC NULLS LAST, marketCap DESC NULLS LAST,
             sharesOutstanding DESC NULLS LAST, fiftyTwoWeekHigh DESC NULLS LAST, fiftyTwoWeekLow DESC NULLS LAST,
             trailingPE DESC NULLS LAST, dividendYield DESC NULLS LAST, beta DESC NULLS LAST,
             recommendationKey DESC NULLS LAST) AS rn
    FROM profile_pulls WHERE fetched_at <= TIMESTAMPTZ '2024-12-20 23:59:59.999999+00')
  WHERE rn = 1),
profile AS (
  SELECT symbol, coalesce(longName, shortName, 'N/A') AS company_name, marketCap AS market_cap,
         sector, industry, country, coalesce(currency, 'USD') AS currency, exchange,
         CASE WHEN isfinite(fiftyTwoWeekHigh) THEN fiftyTwoWeekHigh END AS fifty_two_week_high,
         CASE WHEN isfinite(fiftyTwoWeekLow) THEN fiftyTwoWeekLow END AS fifty_two_week_low,
         CASE WHEN regexp_full_match(trailingPE, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(trailingPE) AS DOUBLE) END AS pe_ratio,
         CASE WHEN isfinite(dividendYield) THEN dividendYield END AS dividend_yield,
         CASE WHEN isfinite(beta) THEN beta END AS beta
  FROM latest),
figures AS (
  SELECT u.symbol, u.industry, f.figure, f.value
  FROM universe u JOIN (UNPIVOT (SELECT symbol, pe_ratio, dividend_yield, beta FROM profile)
                        ON pe_ratio, dividend_yield, beta INTO NAME figure VALUE value) f USING (symbol)
  WHERE u.industry IS NOT NULL)
SELECT symbol, industry, figure, value, count(*) OVER peers AS peers, median(value) OVER peers AS peer_median,
       (rank() OVER (PARTITION BY industry, figure ORDER BY value) - 1) / count(*) OVER peers AS lower_share
FROM figures WINDOW peers AS (PARTITION BY industry, figure)

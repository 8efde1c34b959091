-- Each position's six-month return minus each benchmark's, in percentage points.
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
bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, bar_ts, exchange_tz, feed
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY symbol, trade_date
             ORDER BY fetched_at DESC, (feed = 'single') DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                                     if(isnan(close), NULL, close) AS close),
                 CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed))
  WHERE rn = 1),
positions AS (
  SELECT symbol, start_price, end_price, 100.0 / start_price AS shares, CAST(100.0 AS DOUBLE) AS start_value,
         100.0 / start_price * end_price AS end_value,
         (100.0 / start_price * end_price - 100.0) / 100.0 * 100.0 AS return_pct,
         100.0 / start_price * end_price - 100.0 AS profit
  FROM (SELECT b.symbol, arg_min(b.close, b.trade_date) AS start_price, arg_max(b.close, b.trade_date) AS end_price
        FROM bars b JOIN universe u ON u.symbol = b.symbol
        WHERE b.trade_date >= DATE '2024-06-20' AND b.trade_date < DATE '2024-12-20' AND b.close IS NOT NULL
        GROUP BY b.symbol)
  WHERE start_price > 0),
benchmarks AS (
  SELECT symbol, (last_close - first_close) / first_close AS total_return,
         100.0 * (1 + (last_close - first_close) / first_close) AS end_value,
         100.0 * (1 + (last_close - first_close) / first_close) - 100.0 AS profit
  FROM (SELECT symbol, arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close, count(*) AS n
        FROM bars
        WHERE symbol IN ('QZWLD', 'QZTEC') AND trade_date >= DATE '2024-06-20' AND trade_date < DATE '2024-12-20'
              AND close IS NOT NULL
        GROUP BY symbol)
  WHERE n >= 2 AND first_close > 0)
SELECT p.symbol, b.symbol AS benchmark, p.return_pct, 100.0 * b.total_return AS benchmark_pct,
       p.return_pct - 100.0 * b.total_return AS excess_pct, p.return_pct - 100.0 * b.total_return > 0 AS beats
FROM positions p, benchmarks b

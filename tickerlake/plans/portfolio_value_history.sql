-- Every position valued at its last close on every day of the period on which one of them trades.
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
closes AS (
  SELECT b.symbol, trade_date, close FROM bars b JOIN universe u ON u.symbol = b.symbol
  WHERE trade_date >= DATE '2024-06-20' AND trade_date < DATE '2024-12-20' AND close IS NOT NULL),
positions AS (SELECT symbol, 100.0 / p AS shares FROM (SELECT symbol, arg_min(close, trade_date) AS p FROM closes GROUP BY symbol) WHERE p > 0),
held AS (SELECT c.* FROM closes c JOIN positions p ON p.symbol = c.symbol),
daily AS (
  SELECT d.trade_date, p.symbol, coalesce(shares * arg_max(close, h.trade_date), 100.0) AS worth,
         count(*) FILTER (WHERE h.trade_date = d.trade_date) AS priced
  FROM (SELECT DISTINCT trade_date FROM held) d CROSS JOIN positions p
  LEFT JOIN held h ON h.symbol = p.symbol AND h.trade_date <= d.trade_date
  GROUP BY d.trade_date, p.symbol, shares),
totals AS (SELECT trade_date, sum(worth) AS total_value, count(*) * 100.0 AS invested, CAST(sum(priced) AS BIGINT) AS priced FROM daily GROUP BY trade_date)
SELECT trade_date, total_value, total_value / invested AS growth, total_value / max(total_value) OVER (ORDER BY trade_date) AS of_peak, priced
FROM totals

-- Unbroken runs of exchange days without a complete bar, per master ticker and benchmark, up to 2024-12-20.
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY symbol, trade_date
             ORDER BY fetched_at DESC, (feed = 'single') DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                           if(isnan(close), NULL, close) AS close),
                 CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed))
  WHERE rn = 1),
tickers AS (
  SELECT DISTINCT regexp_replace(YahooSymbolClean, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS symbol FROM companies
  UNION SELECT unnest(['QZWLD', 'QZTEC'])),
zone AS (SELECT symbol, min(exchange_tz) AS exchange_tz FROM bar_feed GROUP BY symbol),
days AS (SELECT DISTINCT zone.exchange_tz, trade_date FROM bars JOIN zone USING (symbol)),
span AS (SELECT * FROM bars WHERE trade_date BETWEEN DATE '2024-12-20' - 2190 AND DATE '2024-12-20'),
first AS (SELECT symbol, min(trade_date) AS first_date FROM span JOIN tickers USING (symbol) GROUP BY symbol),
due AS (
  SELECT f.symbol, d.trade_date, s.symbol IS NULL AS missing,
         s.open IS NULL OR s.high IS NULL OR s.low IS NULL OR s.close IS NULL OR s.volume IS NULL AS lacking,
         row_number() OVER (PARTITION BY f.symbol ORDER BY d.trade_date) AS n
  FROM first f JOIN zone z USING (symbol)
  JOIN days d ON d.exchange_tz = z.exchange_tz AND d.trade_date BETWEEN f.first_date AND DATE '2024-12-20'
  LEFT JOIN span s ON s.symbol = f.symbol AND s.trade_date = d.trade_date),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS run FROM due WHERE lacking)
SELECT symbol, min(trade_date) AS from_date, max(trade_date) AS to_date, count(*) AS lacking_days,
       count(*) FILTER (missing) AS missing_bars
FROM runs GROUP BY symbol, run
UNION ALL
SELECT symbol, DATE '2024-12-20' - 2190, DATE '2024-12-20', NULL, NULL
FROM tickers WHERE symbol <> '' AND symbol NOT IN (SELECT symbol FROM first)

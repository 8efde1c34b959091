-- Master tickers whose last bar on or before 2024-12-20 is before 2024-12-10, or missing.
WITH bars AS (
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
last_bar AS (SELECT symbol, max(trade_date) AS last_trade_date FROM bars WHERE trade_date <= DATE '2024-12-20' GROUP BY symbol),
requested AS (SELECT DISTINCT YahooSymbolClean AS ticker FROM companies WHERE YahooSymbolClean IS NOT NULL)
SELECT r.ticker, l.last_trade_date, CAST(DATE '2024-12-20' - l.last_trade_date AS INTEGER) AS age_days
FROM requested r LEFT JOIN last_bar l ON r.ticker = l.symbol
WHERE l.last_trade_date IS NULL OR l.last_trade_date < DATE '2024-12-10'

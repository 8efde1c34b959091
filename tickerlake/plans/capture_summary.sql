-- One-row summary of the capture at 2024-12-20.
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
recent AS (SELECT * FROM bars WHERE trade_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-20'),
counts AS (SELECT symbol, count(*) FILTER (WHERE trade_date >= DATE '2024-12-01') AS n_this,
                  count(*) FILTER (WHERE trade_date < DATE '2024-12-01') AS n_prev
           FROM recent GROUP BY symbol),
with_metrics AS (SELECT symbol FROM counts WHERE n_this >= 5 OR n_prev > 0),
requested AS (SELECT DISTINCT YahooSymbolClean AS ticker FROM companies WHERE YahooSymbolClean IS NOT NULL),
history AS (SELECT DISTINCT symbol FROM bars WHERE trade_date BETWEEN DATE '2018-12-22' AND DATE '2024-12-20')
SELECT (SELECT count(*) FROM companies) AS records,
       (SELECT count(*) FROM requested) AS tickers_requested,
       (SELECT count(*) FROM requested WHERE ticker IN (SELECT symbol FROM with_metrics)) AS tickers_with_metrics,
       (SELECT count(*) FROM requested WHERE ticker NOT IN (SELECT symbol FROM with_metrics)) AS tickers_failed

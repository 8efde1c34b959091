-- Complete panel bars, else all single-download bars of tickers without a complete panel bar.
WITH dated AS (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                                 if(isnan(close), NULL, close) AS close),
                      CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY feed, symbol, trade_date
           ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                    high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
  FROM dated),
best AS (SELECT * FROM ranked WHERE rn = 1),
primary_bars AS (SELECT * FROM best WHERE feed = 'panel' AND open IS NOT NULL AND high IS NOT NULL
                 AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL)
SELECT symbol, trade_date, open, high, low, close, volume, 'panel' AS source FROM primary_bars
UNION ALL
SELECT symbol, trade_date, open, high, low, close, volume, 'single' AS source FROM best
WHERE feed = 'single' AND symbol NOT IN (SELECT symbol FROM primary_bars)

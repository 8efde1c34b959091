-- Fourteen-bar RSI with plain means of gains and losses over complete bars.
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
complete AS (
  SELECT symbol, trade_date, close FROM bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL),
c AS (SELECT symbol, trade_date, row_number() OVER w AS n, close - lag(close) OVER w AS chg
         FROM complete WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
r AS (SELECT symbol, trade_date, n,
             avg(greatest(coalesce(chg, 0.0), 0.0)) OVER f AS gain, avg(greatest(-coalesce(chg, 0.0), 0.0)) OVER f AS loss
      FROM c WINDOW f AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, trade_date, CASE WHEN n > 14 AND loss > 0 THEN 100.0 - 100.0 / (1.0 + gain / loss) END AS rsi FROM r

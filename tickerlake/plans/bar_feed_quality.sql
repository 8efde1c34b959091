-- Per-ticker validation of the raw feed.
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
dated AS (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                             if(isnan(close), NULL, close) AS close),
                  CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed),
raw AS (
  SELECT symbol, count(*) AS rows, count(DISTINCT trade_date) AS bars,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bar_feed) x WHERE x.symbol = dated.symbol) AS exact_repeats
  FROM dated GROUP BY symbol),
versions AS (
  SELECT symbol, trade_date, count(*) AS n
  FROM (SELECT DISTINCT symbol, trade_date, open, high, low, close, volume FROM dated)
  GROUP BY symbol, trade_date),
corr AS (SELECT symbol, count(*) FILTER (WHERE n >= 2) AS corrected_bars FROM versions GROUP BY symbol),
chosen AS (
  SELECT symbol,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE close = 0) AS zero_close,
         count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND (high < low OR open < low OR open > high OR close < low OR close > high)) AS bad_range,
         min(trade_date) AS first_date, max(trade_date) AS last_date
  FROM bars GROUP BY symbol)
SELECT symbol, rows, bars, exact_repeats, corrected_bars, null_close, zero_close, bad_range, first_date, last_date
FROM raw JOIN corr USING (symbol) JOIN chosen USING (symbol)

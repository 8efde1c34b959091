-- Six-month return of the two benchmark tickers, with the value of 100 invested.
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
SELECT * FROM benchmarks

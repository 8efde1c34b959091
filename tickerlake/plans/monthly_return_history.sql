-- Month-by-month close-to-close return of every ticker.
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
m AS (
  SELECT symbol, date_trunc('month', trade_date)::DATE AS month,
         arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) AS last_close, count(*) AS bars
  FROM bars GROUP BY 1, 2),
k AS (SELECT *, lag(last_close) OVER (PARTITION BY symbol ORDER BY month) AS prev_close FROM m WHERE last_close IS NOT NULL)
SELECT symbol, month, last_close, prev_close,
       CASE WHEN prev_close > 0 THEN (last_close - prev_close) / prev_close * 100 END AS return_pct, bars
FROM k

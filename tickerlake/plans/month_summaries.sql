-- One summary of the daily bars per ticker and calendar month.
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY symbol, trade_date
             ORDER BY fetched_at DESC, (feed = 'single') DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                           if(isnan(close), NULL, close) AS close),
                 CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed))
  WHERE rn = 1)
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS bars,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_min_null(open, trade_date) AS first_open, arg_min_null(close, trade_date) AS first_close,
       arg_max_null(close, trade_date) AS last_close, max(high) AS high, min(low) AS low,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(close) AS closes, avg(close) AS mean_close,
       stddev_samp(close) AS close_deviation
FROM bars GROUP BY ALL

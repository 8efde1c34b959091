-- One trailing period (3mo: 90 days before 2024-12-20) per ticker.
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
  WHERE rn = 1)
  SELECT symbol,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CASE WHEN arg_min_null(close, trade_date) > 0
              THEN (arg_max_null(close, trade_date) - arg_min_null(close, trade_date)) / arg_min_null(close, trade_date) * 100
              ELSE 0.0 END) AS DOUBLE) + 0.0 END AS pct_change,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', max(high)) AS DOUBLE) + 0.0 END AS high,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', min(low)) AS DOUBLE) + 0.0 END AS low,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CAST(sum(CAST(close AS DECIMAL(20, 6))) AS DOUBLE) / count(close)) AS DOUBLE) + 0.0 END AS avg,
         CASE WHEN count(*) >= 2 THEN CAST(coalesce(sum(volume), 0) AS BIGINT) END AS volume,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', stddev_samp(close)) AS DOUBLE) + 0.0 END AS volatility
  FROM bars WHERE trade_date BETWEEN DATE '2024-09-21' AND DATE '2024-12-20' GROUP BY symbol

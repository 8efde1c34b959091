-- All five trailing periods at 2024-12-20 as thirty columns per ticker.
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
syms AS (SELECT DISTINCT symbol FROM bars WHERE trade_date <= DATE '2024-12-20'),
p3 AS (
  SELECT symbol,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CASE WHEN arg_min_null(close, trade_date) > 0
              THEN (arg_max_null(close, trade_date) - arg_min_null(close, trade_date)) / arg_min_null(close, trade_date) * 100
              ELSE 0.0 END) AS DOUBLE) + 0.0 END AS pct_change_3mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', max(high)) AS DOUBLE) + 0.0 END AS high_3mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', min(low)) AS DOUBLE) + 0.0 END AS low_3mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CAST(sum(CAST(close AS DECIMAL(20, 6))) AS DOUBLE) / count(close)) AS DOUBLE) + 0.0 END AS avg_3mo,
         CASE WHEN count(*) >= 2 THEN CAST(coalesce(sum(volume), 0) AS BIGINT) END AS volume_3mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', stddev_samp(close)) AS DOUBLE) + 0.0 END AS volatility_3mo
  FROM bars WHERE trade_date BETWEEN DATE '2024-09-21' AND DATE '2024-12-20' GROUP BY symbol
),
p6 AS (
  SELECT symbol,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CASE WHEN arg_min_null(close, trade_date) > 0
              THEN (arg_max_null(close, trade_date) - arg_min_null(close, trade_date)) / arg_min_null(close, trade_date) * 100
              ELSE 0.0 END) AS DOUBLE) + 0.0 END AS pct_change_6mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', max(high)) AS DOUBLE) + 0.0 END AS high_6mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', min(low)) AS DOUBLE) + 0.0 END AS low_6mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CAST(sum(CAST(close AS DECIMAL(20, 6))) AS DOUBLE) / count(close)) AS DOUBLE) + 0.0 END AS avg_6mo,
         CASE WHEN count(*) >= 2 THEN CAST(coalesce(sum(volume), 0) AS BIGINT) END AS volume_6mo,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', stddev_samp(close)) AS DOUBLE) + 0.0 END AS volatility_6mo
  FROM bars WHERE trade_date BETWEEN DATE '2024-06-23' AND DATE '2024-12-20' GROUP BY symbol
),
pytd AS (
  SELECT symbol,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CASE WHEN arg_min_null(close, trade_date) > 0
              THEN (arg_max_null(close, trade_date) - arg_min_null(close, trade_date)) / arg_min_null(close, trade_date) * 100
              ELSE 0.0 END) AS DOUBLE) + 0.0 END AS pct_change_ytd,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', max(high)) AS DOUBLE) + 0.0 END AS high_ytd,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', min(low)) AS DOUBLE) + 0.0 END AS low_ytd,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CAST(sum(CAST(close AS DECIMAL(20, 6))) AS DOUBLE) / count(close)) AS DOUBLE) + 0.0 END AS avg_ytd,
         CASE WHEN count(*) >= 2 THEN CAST(coalesce(sum(volume), 0) AS BIGINT) END AS volume_ytd,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', stddev_samp(close)) AS DOUBLE) + 0.0 END AS volatility_ytd
  FROM bars WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-20' GROUP BY symbol
),
p1 AS (
  SELECT symbol,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CASE WHEN arg_min_null(close, trade_date) > 0
              THEN (arg_max_null(close, trade_date) - arg_min_null(close, trade_date)) / arg_min_null(close, trade_date) * 100
              ELSE 0.0 END) AS DOUBLE) + 0.0 END AS pct_change_1yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', max(high)) AS DOUBLE) + 0.0 END AS high_1yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', min(low)) AS DOUBLE) + 0.0 END AS low_1yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CAST(sum(CAST(close AS DECIMAL(20, 6))) AS DOUBLE) / count(close)) AS DOUBLE) + 0.0 END AS avg_1yr,
         CASE WHEN count(*) >= 2 THEN CAST(coalesce(sum(volume), 0) AS BIGINT) END AS volume_1yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', stddev_samp(close)) AS DOUBLE) + 0.0 END AS volatility_1yr
  FROM bars WHERE trade_date BETWEEN DATE '2023-12-21' AND DATE '2024-12-20' GROUP BY symbol
),
p5 AS (
  SELECT symbol,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CASE WHEN arg_min_null(close, trade_date) > 0
              THEN (arg_max_null(close, trade_date) - arg_min_null(close, trade_date)) / arg_min_null(close, trade_date) * 100
              ELSE 0.0 END) AS DOUBLE) + 0.0 END AS pct_change_5yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', max(high)) AS DOUBLE) + 0.0 END AS high_5yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', min(low)) AS DOUBLE) + 0.0 END AS low_5yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', CAST(sum(CAST(close AS DECIMAL(20, 6))) AS DOUBLE) / count(close)) AS DOUBLE) + 0.0 END AS avg_5yr,
         CASE WHEN count(*) >= 2 THEN CAST(coalesce(sum(volume), 0) AS BIGINT) END AS volume_5yr,
         CASE WHEN count(*) >= 2 THEN CAST(printf('%.2f', stddev_samp(close)) AS DOUBLE) + 0.0 END AS volatility_5yr
  FROM bars WHERE trade_date BETWEEN DATE '2019-12-22' AND DATE '2024-12-20' GROUP BY symbol
)
SELECT s.symbol,
       pct_change_3mo,
       high_3mo,
       low_3mo,
       avg_3mo,
       volume_3mo,
       volatility_3mo,
       pct_change_6mo,
       high_6mo,
       low_6mo,
       avg_6mo,
       volume_6mo,
       volatility_6mo,
       pct_change_ytd,
       high_ytd,
       low_ytd,
       avg_ytd,
       volume_ytd,
       volatility_ytd,
       pct_change_1yr,
       high_1yr,
       low_1yr,
       avg_1yr,
       volume_1yr,
       volatility_1yr,
       pct_change_5yr,
       high_5yr,
       low_5yr,
       avg_5yr,
       volume_5yr,
       volatility_5yr
FROM syms s LEFT JOIN p3 USING (symbol) LEFT JOIN p6 USING (symbol) LEFT JOIN pytd USING (symbol)
     LEFT JOIN p1 USING (symbol) LEFT JOIN p5 USING (symbol)

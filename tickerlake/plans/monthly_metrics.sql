-- Reporting-month figures per ticker at 2024-12-20; cents rounded as Python rounds the binary value.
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
counts AS (SELECT symbol, count(*) FILTER (WHERE trade_date >= DATE '2024-12-01') AS n_this FROM recent GROUP BY symbol),
chosen AS (
  SELECT r.* FROM recent r JOIN counts c USING (symbol)
  WHERE (c.n_this >= 5 AND r.trade_date >= DATE '2024-12-01') OR (c.n_this < 5 AND r.trade_date < DATE '2024-12-01')),
agg AS (
  SELECT symbol, arg_min_null(open, trade_date) AS o, arg_max_null(close, trade_date) AS c,
         max(high) AS h, min(low) AS l, CAST(coalesce(sum(volume), 0) AS BIGINT) AS v,
         CAST(sum(CAST(close AS DECIMAL(20, 6))) AS DOUBLE) / count(close) AS a,
         stddev_samp(close) AS s, count(*) AS n, min(trade_date) AS d0, max(trade_date) AS d1
  FROM chosen GROUP BY symbol)
SELECT symbol, o AS monthly_open, c AS monthly_close, h AS monthly_high, l AS monthly_low, v AS monthly_volume,
       CAST(printf('%.2f', CASE WHEN o > 0 THEN (c - o) / o * 100 ELSE 0.0 END) AS DOUBLE) + 0.0 AS monthly_pct_change,
       CAST(printf('%.2f', a) AS DOUBLE) + 0.0 AS monthly_avg_price,
       CAST(printf('%.2f', s) AS DOUBLE) + 0.0 AS monthly_volatility,
       n AS trading_days_in_month, d0 AS data_start_date, d1 AS data_end_date
FROM agg

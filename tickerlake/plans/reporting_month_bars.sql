-- Reporting-month bars at 2024-12-20: December if it has five bars, else all of November.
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
counts AS (SELECT symbol, count(*) FILTER (WHERE trade_date >= DATE '2024-12-01') AS n_this FROM recent GROUP BY symbol)
SELECT r.symbol, r.trade_date,
       CASE WHEN c.n_this >= 5 THEN DATE '2024-12-01' ELSE DATE '2024-11-01' END AS month,
       r.open, r.high, r.low, r.close, r.volume
FROM recent r JOIN counts c USING (symbol)
WHERE (c.n_this >= 5 AND r.trade_date >= DATE '2024-12-01') OR (c.n_this < 5 AND r.trade_date < DATE '2024-12-01')

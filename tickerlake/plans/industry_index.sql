-- Daily equal-weighted price index of every industry, with the members of the latest snapshot before each day.
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY symbol, trade_date
             ORDER BY fetched_at DESC, (feed = 'single') DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                           if(isnan(close), NULL, close) AS close),
                 CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date FROM bar_feed))
  WHERE rn = 1),
returns AS (
  SELECT symbol, trade_date, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r
  FROM bars WHERE isfinite(close) AND close > 0),
last_run AS (
  SELECT * FROM snapshot_archive WHERE YahooSymbolClean IS NOT NULL
  QUALIFY run_ts = max(run_ts) OVER (PARTITION BY YahooSymbolClean, snapshot_date)),
members AS (SELECT YahooSymbolClean AS symbol, snapshot_date, min(main_industry) AS industry FROM last_run GROUP BY ALL),
dates AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
          FROM (SELECT DISTINCT snapshot_date FROM snapshot_archive)),
days AS (
  SELECT m.industry, r.trade_date, count(*) AS members, avg(r.r) AS day_return
  FROM returns r
  JOIN dates d ON r.trade_date > d.snapshot_date AND (d.next_date IS NULL OR r.trade_date <= d.next_date)
  JOIN members m ON m.symbol = r.symbol AND m.snapshot_date = d.snapshot_date
  WHERE r.r IS NOT NULL AND m.industry IS NOT NULL GROUP BY ALL)
SELECT industry, trade_date, members, day_return,
       100 * product(1 + day_return) OVER (PARTITION BY industry ORDER BY trade_date) AS level
FROM days

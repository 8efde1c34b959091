-- Monthly figures of every month end twice, from what was fetched up to three days later and from all rows, where they differ.
WITH dated AS (
  SELECT *, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date
  FROM (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                          if(isnan(close), NULL, close) AS close) FROM bar_feed)),
dates AS (
  SELECT CAST(e - greatest(isodow(e) - 5, 0) * INTERVAL 1 DAY AS DATE) AS s
  FROM (SELECT last_day(m) AS e FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m))),
states AS (
  SELECT s, side, symbol, trade_date, open, high, low, close, volume
  FROM (SELECT *, row_number() OVER (
             PARTITION BY s, side, symbol, trade_date
             ORDER BY fetched_at DESC, (feed = 'single') DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
        FROM dates, (VALUES ('old'), ('new')) v(side), dated
        WHERE trade_date BETWEEN date_trunc('month', s) - INTERVAL 1 MONTH AND s
          AND (side = 'new' OR fetched_at < timezone('UTC', CAST(s + INTERVAL 3 DAY AS TIMESTAMP))))
  WHERE rn = 1),
counted AS (
  SELECT *, count(*) FILTER (WHERE trade_date >= date_trunc('month', s)) OVER (PARTITION BY s, side, symbol) AS n_this FROM states),
figures AS (
  SELECT s, side, symbol, arg_min_null(open, trade_date) AS o, arg_max_null(close, trade_date) AS c, max(high) AS h, min(low) AS l,
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS v, count(*) AS n
  FROM counted WHERE (n_this >= 5) = (trade_date >= date_trunc('month', s)) GROUP BY ALL)
SELECT b.s AS snapshot_date, b.symbol, a.c AS old_close, b.c AS new_close, a.v AS old_volume, b.v AS new_volume, a.n AS old_days, b.n AS new_days
FROM (SELECT * FROM figures WHERE side = 'new') b
LEFT JOIN (SELECT * FROM figures WHERE side = 'old') a ON a.s = b.s AND a.symbol = b.symbol
WHERE a.n IS NULL OR (a.o, a.c, a.h, a.l, a.v, a.n) IS DISTINCT FROM (b.o, b.c, b.h, b.l, b.v, b.n)

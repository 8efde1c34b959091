-- Verdicts of 18 month ends, each from the cash flows and pulls known then, and the mean return over the next six months.
WITH dated AS (
  SELECT *, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS trade_date
  FROM (SELECT * REPLACE (if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                          if(isnan(close), NULL, close) AS close) FROM bar_feed)),
bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume
  FROM (SELECT *, row_number() OVER (
             PARTITION BY symbol, trade_date
             ORDER BY fetched_at DESC, (feed = 'single') DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                      high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn FROM dated)
  WHERE rn = 1),
dates AS (
  SELECT CAST(e - greatest(isodow(e) - 5, 0) * INTERVAL 1 DAY AS DATE) AS d
  FROM (SELECT last_day(m) AS e FROM range(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m))),
latest AS (
  SELECT * FROM (
    SELECT d, p.*, row_number() OVER (PARTITION BY d, symbol ORDER BY fetched_at DESC, longName DESC NULLS LAST,
             shortName DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, country DESC NULLS LAST,
             currency DESC NULLS LAST, exchange DESC NULLS LAST, marketCap DESC NULLS LAST,
             sharesOutstanding DESC NULLS LAST) AS rn
    FROM dates JOIN profile_pulls p ON fetched_at < timezone('UTC', CAST(d + INTERVAL 1 DAY AS TIMESTAMP)))
  WHERE rn = 1),
statements AS (
  SELECT d, symbol, period_end, line_item, max(amount) AS amount
  FROM dates JOIN cashflow_lines ON period_end <= d GROUP BY ALL),
fcf AS (
  SELECT * FROM (
    SELECT s.d, s.symbol, s.period_end,
           CASE WHEN r.symbol IS NOT NULL THEN max(CASE WHEN line_item = 'Free Cash Flow' THEN amount END)
                ELSE max(CASE WHEN line_item = 'Total Cash From Operating Activities' THEN amount END)
                   + max(CASE WHEN line_item = 'Capital Expenditures' THEN amount END) END AS fcf
    FROM statements s
    LEFT JOIN (SELECT DISTINCT d, symbol FROM statements WHERE line_item = 'Free Cash Flow') r ON r.symbol = s.symbol AND r.d = s.d
    GROUP BY s.d, s.symbol, s.period_end, r.symbol)
  WHERE fcf IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d, symbol ORDER BY period_end DESC) AS k FROM fcf),
base AS (
  SELECT d, symbol, CASE WHEN count(*) >= 3 THEN avg(CASE WHEN k <= 3 THEN fcf END) ELSE max(CASE WHEN k = 1 THEN fcf END) END AS b
  FROM ranked GROUP BY d, symbol),
valued AS (
  SELECT base.d, base.symbol,
         ((SELECT sum(b * pow(1.03, t) / pow(1.10, t)) FROM range(1, 11) r(t))
          + b * pow(1.03, 10) * 1.02 / (0.10 - 0.02) / pow(1.10, 10)) / sharesOutstanding AS per_share
  FROM base JOIN latest ON latest.d = base.d AND latest.symbol = base.symbol WHERE b > 0 AND sharesOutstanding > 0),
priced AS (
  SELECT v.d, v.symbol, per_share, arg_max_null(close, trade_date) FILTER (WHERE trade_date <= v.d) AS price,
         arg_max_null(close, trade_date) AS later, max(trade_date) AS last_date
  FROM valued v JOIN bars ON bars.symbol = v.symbol AND trade_date <= v.d + INTERVAL 6 MONTH
  GROUP BY ALL HAVING min(trade_date) <= v.d),
judged AS (
  SELECT d, CASE WHEN (per_share - price) / per_share >= 0.30 THEN 'Undervalued' WHEN price <= per_share THEN 'Fair' ELSE 'Overvalued' END AS verdict,
         CASE WHEN price > 0 AND last_date > d THEN (later - price) / price * 100 END AS ret
  FROM priced WHERE price IS NOT NULL)
SELECT d AS valued_on, verdict, count(*) AS companies, count(ret) AS returns, avg(ret) AS mean_return_pct
FROM judged GROUP BY ALL

-- Value per share against the close on or before 2024-12-20, with a 30% margin for undervalued.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, longName DESC NULLS LAST,
             shortName DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, country DESC NULLS LAST,
             currency DESC NULLS LAST, exchange DESC NULLS LAST, marketCap DESC NULLS LAST,
             sharesOutstanding DESC NULLS LAST, fiftyTwoWeekHigh DESC NULLS LAST, fiftyTwoWeekLow DESC NULLS LAST,
             trailingPE DESC NULLS LAST, dividendYield DESC NULLS LAST, beta DESC NULLS LAST,
             recommendationKey DESC NULLS LAST) AS rn
    FROM profile_pulls)
  WHERE rn = 1),
statements AS (
  SELECT symbol, period_end, line_item, max(amount) AS amount FROM cashflow_lines GROUP BY 1, 2, 3),
fcf AS (
  SELECT symbol, period_end, fcf, branch FROM (
    SELECT s.symbol, s.period_end,
           CASE WHEN r.symbol IS NOT NULL THEN max(CASE WHEN line_item = 'Free Cash Flow' THEN amount END)
                ELSE max(CASE WHEN line_item = 'Total Cash From Operating Activities' THEN amount END)
                   + max(CASE WHEN line_item = 'Capital Expenditures' THEN amount END) END AS fcf,
           CASE WHEN r.symbol IS NOT NULL THEN 'reported' ELSE 'derived' END AS branch
    FROM statements s
    LEFT JOIN (SELECT DISTINCT symbol FROM statements WHERE line_item = 'Free Cash Flow') r ON r.symbol = s.symbol
    GROUP BY s.symbol, s.period_end, r.symbol)
  WHERE fcf IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY period_end DESC) AS k FROM fcf),
base AS (
  SELECT g.symbol, g.periods, g.base_fcf, l.sharesOutstanding AS shares,
         coalesce(g.base_fcf > 0 AND l.sharesOutstanding > 0, false) AS usable
  FROM (SELECT symbol, count(*) AS periods,
               CASE WHEN count(*) >= 3 THEN avg(CASE WHEN k <= 3 THEN fcf END)
                    ELSE max(CASE WHEN k = 1 THEN fcf END) END AS base_fcf
        FROM ranked GROUP BY symbol) g
  LEFT JOIN latest l ON l.symbol = g.symbol),
dcf AS (
  SELECT symbol, base_fcf, shares, pv_fcf, terminal_value,
         pv_fcf + terminal_value / pow(1.10, 10) AS intrinsic_value
  FROM (SELECT symbol, base_fcf, shares,
               (SELECT sum(base_fcf * pow(1.03, t) / pow(1.10, t)) FROM range(1, 11) r(t)) AS pv_fcf,
               base_fcf * pow(1.03, 10) * 1.02 / (0.10 - 0.02) AS terminal_value
        FROM base WHERE usable)),
bars AS (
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
quote AS (
  SELECT symbol, arg_max_null(close, trade_date) AS price FROM bars WHERE trade_date <= DATE '2024-12-20' GROUP BY symbol),
valued AS (
  SELECT d.*, d.intrinsic_value / d.shares AS value_per_share, q.price,
         CASE WHEN q.price IS NOT NULL THEN (d.intrinsic_value / d.shares - q.price) / (d.intrinsic_value / d.shares) END AS margin
  FROM dcf d LEFT JOIN quote q ON q.symbol = d.symbol)
SELECT symbol, value_per_share, price, margin, CASE WHEN margin IS NULL THEN NULL WHEN margin >= 0.30 THEN 'Undervalued' WHEN margin >= 0 THEN 'Fair' ELSE 'Overvalued' END AS verdict FROM valued

-- Mean of the three newest free cash flows (or the newest alone), shares and usability per ticker.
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
  LEFT JOIN latest l ON l.symbol = g.symbol)
SELECT symbol, periods, base_fcf, shares, usable FROM base

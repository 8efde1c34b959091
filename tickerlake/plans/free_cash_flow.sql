-- Reported free cash flow per ticker and period, else operating cash flow plus capital expenditure.
WITH statements AS (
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
  WHERE fcf IS NOT NULL)
SELECT * FROM fcf

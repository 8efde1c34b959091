-- One amount per ticker, period end and line item (a non-null amount wins over NULL).
WITH statements AS (
  SELECT symbol, period_end, line_item, max(amount) AS amount FROM cashflow_lines GROUP BY 1, 2, 3)
SELECT * FROM statements

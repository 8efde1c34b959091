-- Beta and correlation with QZWLD over the dates of five years up to 2024-12-20 on which both have a close above zero.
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
closes AS (SELECT symbol, trade_date, close FROM bars WHERE close > 0 AND trade_date >= DATE '2019-12-20' AND trade_date < DATE '2024-12-20'),
moves AS (
  SELECT c.symbol, c.close / lag(c.close) OVER w - 1 AS own, m.close / lag(m.close) OVER w - 1 AS market
  FROM closes c JOIN closes m ON m.symbol = 'QZWLD' AND m.trade_date = c.trade_date
  WINDOW w AS (PARTITION BY c.symbol ORDER BY c.trade_date))
SELECT symbol, count(own) AS returns, CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM moves GROUP BY symbol HAVING count(*) >= 2

-- Mean price change to the next snapshot per fifth of the tickers, sorted by each stored figure.
WITH dates AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
               FROM (SELECT DISTINCT snapshot_date FROM snapshot_archive)),
last_run AS (
  SELECT * FROM snapshot_archive WHERE YahooSymbolClean IS NOT NULL
  QUALIFY run_ts = max(run_ts) OVER (PARTITION BY YahooSymbolClean, snapshot_date)),
stored AS (
  SELECT YahooSymbolClean AS symbol, snapshot_date,
         max(current_price) FILTER (isfinite(current_price)) AS price,
         max(monthly_pct_change) FILTER (isfinite(monthly_pct_change)) AS monthly_pct_change,
         max(pct_change_3mo) FILTER (isfinite(pct_change_3mo)) AS pct_change_3mo,
         max(pct_change_ytd) FILTER (isfinite(pct_change_ytd)) AS pct_change_ytd,
         max(pct_change_1yr) FILTER (isfinite(pct_change_1yr)) AS pct_change_1yr,
         max(pe_ratio) FILTER (isfinite(pe_ratio)) AS pe_ratio, max(beta) FILTER (isfinite(beta)) AS beta
  FROM last_run GROUP BY ALL),
moves AS (
  SELECT s.*, CASE WHEN s.price > 0 THEN (n.price / s.price - 1) * 100 END AS return_pct
  FROM stored s JOIN dates d USING (snapshot_date)
  LEFT JOIN stored n ON n.symbol = s.symbol AND n.snapshot_date = d.next_date
  WHERE d.next_date IS NOT NULL),
figures AS (
  UNPIVOT (SELECT * EXCLUDE (price) FROM moves)
  ON monthly_pct_change, pct_change_3mo, pct_change_ytd, pct_change_1yr, pe_ratio, beta INTO NAME figure VALUE value),
placed AS (
  SELECT *, 1 + (5 * (rank() OVER (PARTITION BY figure, snapshot_date ORDER BY value) - 1))
             // count(*) OVER (PARTITION BY figure, snapshot_date) AS fifth FROM figures)
SELECT figure, snapshot_date, CAST(fifth AS INTEGER) AS fifth, count(*) AS tickers, count(return_pct) AS returns,
       avg(return_pct) AS mean_return_pct
FROM placed GROUP BY ALL

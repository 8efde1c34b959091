-- Month-over-month market-cap change per ticker over the last run of each snapshot date.
WITH latest AS (
  SELECT * FROM snapshot_archive a
  WHERE run_ts = (SELECT max(run_ts) FROM snapshot_archive b WHERE b.snapshot_date = a.snapshot_date)),
caps AS (
  SELECT ticker, snapshot_date, max(market_cap) AS market_cap
  FROM latest WHERE ticker IS NOT NULL AND market_cap IS NOT NULL
  GROUP BY 1, 2)
SELECT ticker, snapshot_date, market_cap,
       lag(market_cap) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS prev_market_cap,
       CASE WHEN lag(market_cap) OVER (PARTITION BY ticker ORDER BY snapshot_date) > 0
            THEN (market_cap - lag(market_cap) OVER (PARTITION BY ticker ORDER BY snapshot_date))
                 / lag(market_cap) OVER (PARTITION BY ticker ORDER BY snapshot_date) * 100.0 END AS change_pct
FROM caps

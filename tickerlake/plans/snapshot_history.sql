-- Rows, non-null tickers and non-null beta cells per snapshot date and capture run of the archive.
SELECT snapshot_date, run_ts, count(*) AS rows, count(ticker) AS tickers, count(beta) AS beta_cells
FROM snapshot_archive
GROUP BY snapshot_date, run_ts

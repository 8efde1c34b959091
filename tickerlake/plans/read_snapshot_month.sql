-- Every archive row of June 2024, all runs and repeats kept.
SELECT YahooSymbolClean, snapshot_date, run_ts, current_price, market_cap
FROM snapshot_archive
WHERE snapshot_date >= DATE '2024-06-01' AND snapshot_date < DATE '2024-07-01'

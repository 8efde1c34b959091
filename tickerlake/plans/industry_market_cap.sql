-- Total market cap per snapshot date and main industry over every archive row.
SELECT snapshot_date, main_industry, CAST(coalesce(sum(market_cap), 0) AS BIGINT) AS total_market_cap
FROM snapshot_archive
WHERE snapshot_date IS NOT NULL AND main_industry IS NOT NULL
GROUP BY 1, 2

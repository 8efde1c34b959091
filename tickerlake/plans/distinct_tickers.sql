-- Distinct non-null fetch tickers of the master.
SELECT DISTINCT YahooSymbolClean AS ticker FROM companies WHERE YahooSymbolClean IS NOT NULL

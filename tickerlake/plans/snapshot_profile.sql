-- Clean snapshot attributes from each ticker's latest pull up to the end of 2024-12-20.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, longName DESC NULLS LAST,
             shortName DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, country DESC NULLS LAST,
             currency DESC NULLS LAST, exchange DESC NULLS LAST, marketCap DESC NULLS LAST,
             sharesOutstanding DESC NULLS LAST, fiftyTwoWeekHigh DESC NULLS LAST, fiftyTwoWeekLow DESC NULLS LAST,
             trailingPE DESC NULLS LAST, dividendYield DESC NULLS LAST, beta DESC NULLS LAST,
             recommendationKey DESC NULLS LAST) AS rn
    FROM profile_pulls WHERE fetched_at <= TIMESTAMPTZ '2024-12-20 23:59:59.999999+00')
  WHERE rn = 1)
SELECT symbol, coalesce(longName, shortName, 'N/A') AS company_name, marketCap AS market_cap,
       sector, industry, country, coalesce(currency, 'USD') AS currency, exchange,
       CASE WHEN isfinite(fiftyTwoWeekHigh) THEN fiftyTwoWeekHigh END AS fifty_two_week_high,
       CASE WHEN isfinite(fiftyTwoWeekLow) THEN fiftyTwoWeekLow END AS fifty_two_week_low,
       CASE WHEN regexp_full_match(trailingPE, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN CAST(trim(trailingPE) AS DOUBLE) END AS pe_ratio,
       CASE WHEN isfinite(dividendYield) THEN dividendYield END AS dividend_yield,
       CASE WHEN isfinite(beta) THEN beta END AS beta
FROM latest

-- The latest pull per ticker, values unchanged.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, longName DESC NULLS LAST,
             shortName DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, country DESC NULLS LAST,
             currency DESC NULLS LAST, exchange DESC NULLS LAST, marketCap DESC NULLS LAST,
             sharesOutstanding DESC NULLS LAST, fiftyTwoWeekHigh DESC NULLS LAST, fiftyTwoWeekLow DESC NULLS LAST,
             trailingPE DESC NULLS LAST, dividendYield DESC NULLS LAST, beta DESC NULLS LAST,
             recommendationKey DESC NULLS LAST) AS rn
    FROM profile_pulls)
  WHERE rn = 1)
SELECT * FROM latest

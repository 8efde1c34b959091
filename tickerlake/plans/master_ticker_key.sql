-- Every master row in file order with the fetch ticker it carries.
SELECT row_number() OVER () - 1 AS row_no, YahooSymbolClean AS _key, *
FROM companies

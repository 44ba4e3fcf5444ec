-- uses: clean_companies
SELECT *
FROM (SELECT * EXCLUDE (sic_industry, sic_sector) FROM clean_companies)
ANTI JOIN master_companies USING (ticker, is_delisted)
WHERE COLUMNS(*) IS NOT NULL
    AND exchange_name IN ('NYSE', 'NASDAQ') AND currency = 'USD' AND length(ticker) <= 10

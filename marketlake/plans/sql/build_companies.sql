-- uses: unseen_listings
SELECT ticker, is_delisted, exchange_id, industry_id, sic_id, company_name, category, currency,
    company_location
FROM unseen_listings
JOIN master_exchanges USING (exchange_name)
JOIN master_industries USING (industry_name, industry_sector)
JOIN master_sic_industries USING (sic_id)
QUALIFY row_number() OVER (PARTITION BY ticker, is_delisted ORDER BY seq) = 1

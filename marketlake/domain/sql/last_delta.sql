SELECT listing.listing_id, listing.loaded_at::DATE AS run_date, company_name, ticker, is_delisted,
    category, currency, company_location, exchange_name, region_name, industry_name,
    industry_sector, sic_industry, sic_sector
FROM master_companies AS listing
LEFT JOIN master_exchanges USING (exchange_id)
LEFT JOIN master_regions USING (region_id)
LEFT JOIN master_industries USING (industry_id)
LEFT JOIN master_sic_industries USING (sic_id)
WHERE listing.loaded_at::DATE = (SELECT max(loaded_at)::DATE FROM master_companies)

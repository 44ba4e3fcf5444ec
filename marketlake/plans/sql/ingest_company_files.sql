-- uses: landed_items
SELECT file_id, item_no, batch_date,
    item ->> 'name' AS company_name,
    item ->> 'ticker' AS ticker,
    item ->> 'exchange' AS exchange_name,
    try_cast(item ->> 'isDelisted' AS BOOLEAN) AS is_delisted,
    item ->> 'category' AS category,
    item ->> 'sector' AS industry_sector,
    item ->> 'industry' AS industry_name,
    item ->> 'sic' AS sic,
    item ->> 'sicSector' AS sic_sector,
    item ->> 'sicIndustry' AS sic_industry,
    item ->> 'currency' AS currency,
    item ->> 'location' AS company_location
FROM landed_items
WHERE feed = 'companies'

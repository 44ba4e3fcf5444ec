-- uses: filled_markets, unseen_listings, extended_sic_industries
WITH regions AS (
    SELECT region_name FROM master_regions
    UNION
    SELECT region_name FROM filled_markets
    WHERE length(region_name) <= 50
        AND regexp_full_match(COLUMNS('local_'), '([01][0-9]|2[0-3]):[0-5][0-9]')
), exchanges AS (
    SELECT exchange_name, region_name
    FROM (
        SELECT exchange_name, region_name, NULL AS seq
        FROM master_exchanges LEFT JOIN master_regions USING (region_id)
        UNION ALL
        SELECT unnest(string_split(primary_exchanges, ', ')), region_name, seq
        FROM filled_markets JOIN regions USING (region_name)
    )
    QUALIFY row_number() OVER (PARTITION BY exchange_name ORDER BY seq NULLS FIRST) = 1
)
SELECT company_name, ticker, is_delisted, category, currency, company_location, exchange_name,
    region_name, industry_name, industry_sector, sic_industry, sic_sector
FROM unseen_listings
JOIN exchanges USING (exchange_name)
JOIN extended_sic_industries USING (sic_id)
QUALIFY row_number() OVER (PARTITION BY ticker, is_delisted ORDER BY seq) = 1

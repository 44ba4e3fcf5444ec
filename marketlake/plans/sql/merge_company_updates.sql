-- uses: clean_companies
SELECT listing_id, ticker, is_delisted,
    coalesce(latest.company_name, listing.company_name) AS company_name,
    coalesce(latest.category, listing.category) AS category,
    coalesce(latest.company_location, listing.company_location) AS company_location,
    latest.seq IS NOT NULL
        AND [latest.company_name, latest.category, latest.company_location]
        IS DISTINCT FROM [listing.company_name, listing.category, listing.company_location]
        AS was_updated
FROM master_companies AS listing
LEFT JOIN (
    SELECT * FROM clean_companies
    WHERE company_name IS NOT NULL AND category IS NOT NULL AND company_location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, is_delisted ORDER BY seq DESC) = 1
) AS latest USING (ticker, is_delisted)

-- uses: clean_companies
SELECT industry_name, industry_sector, false AS is_new FROM master_industries
UNION
SELECT industry_name, industry_sector, true
FROM clean_companies ANTI JOIN master_industries USING (industry_name, industry_sector)
WHERE industry_name IS NOT NULL AND industry_sector IS NOT NULL

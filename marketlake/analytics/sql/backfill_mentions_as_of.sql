-- uses: mentions
SELECT seq, entry_no, published_at, mentions.ticker, company_id, is_delisted, industry_sector
FROM mentions
LEFT JOIN dim_companies
    ON dim_companies.ticker = mentions.ticker AND coalesce(loaded_at, '-infinity') <= published_at
QUALIFY row_number() OVER (
    PARTITION BY seq, entry_no ORDER BY loaded_at DESC NULLS LAST, company_id DESC
) = 1

SELECT * FROM dim_companies
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY loaded_at DESC NULLS LAST, company_id DESC
) = 1

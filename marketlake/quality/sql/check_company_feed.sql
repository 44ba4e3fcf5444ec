-- uses: filled_companies
SELECT seq, rule_name
FROM (
    UNPIVOT (
        SELECT seq,
            is_delisted IS NULL OR company_name || ticker || exchange_name || category
                || industry_sector || industry_name || sic || currency || company_location IS NULL
                AS incomplete,
            length(ticker) > 10 OR length(currency) > 10 OR length(exchange_name) > 100
                OR greatest(
                    length(company_name), length(category), length(industry_sector),
                    length(industry_name), length(sic), length(sic_sector), length(sic_industry),
                    length(company_location)
                ) > 255 AS too_long,
            exchange_name IS NOT NULL AND exchange_id IS NULL AS unknown_exchange,
            industry_name || industry_sector IS NOT NULL AND industry_id IS NULL
                AS unknown_industry,
            NOT (
                regexp_full_match(sic, '[0-9]{1,9}')
                AND try_cast(sic AS BIGINT) IN (SELECT sic_id FROM master_sic_industries)
            ) AND sic IS NOT NULL AS unknown_sic,
            ticker IS NOT NULL AND is_delisted IS NOT NULL
                AND seq > min(seq) OVER (PARTITION BY batch_date, ticker, is_delisted)
                AS repeated_key
        FROM filled_companies
        LEFT JOIN master_exchanges USING (exchange_name)
        LEFT JOIN master_industries USING (industry_name, industry_sector)
    ) ON COLUMNS(* EXCLUDE (seq)) INTO NAME rule_name VALUE is_broken
)
WHERE is_broken

-- uses: finished_files
SELECT file_id, line_no, batch_date,
    try_cast(item ->> 'exchange_id' AS BIGINT) AS exchange_id,
    try_cast(item ->> 'industry_id' AS BIGINT) AS industry_id,
    try_cast(item ->> 'sic_id' AS BIGINT) AS sic_id,
    item ->> 'company_name' AS company_name,
    item ->> 'ticker' AS ticker,
    try_cast(item ->> 'is_delisted' AS BOOLEAN) AS is_delisted,
    item ->> 'category' AS category,
    item ->> 'currency' AS currency,
    item ->> 'company_location' AS company_location
FROM (
    SELECT file_id, batch_date, try_cast(unnest(string_split(body, chr(10))) AS JSON) AS item,
        generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no
    FROM finished_files
    WHERE feed = 'staged_companies' AND is_newest
)
WHERE json_type(item) = 'OBJECT'

WITH versions AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (company_id, loaded_at))) AS content
    FROM dim_companies
), starts AS (
    SELECT *, row_number() OVER history AS version_no,
        count(*) OVER (PARTITION BY ticker) AS n_all
    FROM versions
    WINDOW history AS (PARTITION BY ticker ORDER BY loaded_at NULLS FIRST, company_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER history
)
SELECT ticker, (row_number() OVER periods)::INT AS period_no, company_id, company_name,
    is_delisted, exchange_name, industry_sector, loaded_at AS valid_from,
    lead(loaded_at) OVER periods AS valid_to,
    lead(version_no) OVER periods IS NULL AS is_current,
    coalesce(lead(version_no) OVER periods, n_all + 1) - version_no AS n_versions
FROM starts
WINDOW periods AS (PARTITION BY ticker ORDER BY version_no)

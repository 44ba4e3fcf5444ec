-- uses: filled_companies
SELECT *, CASE WHEN regexp_full_match(sic, '[0-9]{1,9}') THEN sic::BIGINT END AS sic_id
FROM (
    SELECT seq, batch_date, is_delisted,
        CASE WHEN length(COLUMNS(* EXCLUDE (seq, batch_date, is_delisted))) <= 255
            THEN COLUMNS(* EXCLUDE (seq, batch_date, is_delisted)) END
    FROM filled_companies
)

SELECT seq, batch_date, is_delisted,
    CASE WHEN regexp_matches(COLUMNS(* EXCLUDE (seq, batch_date, is_delisted)), '[^\pZ\t-\r\x85]')
        THEN COLUMNS(* EXCLUDE (seq, batch_date, is_delisted)) END
FROM company_feed

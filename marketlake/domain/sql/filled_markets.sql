SELECT seq, batch_date,
    CASE WHEN regexp_matches(COLUMNS(* EXCLUDE (seq, batch_date)), '[^\pZ\t-\r\x85]')
        THEN COLUMNS(* EXCLUDE (seq, batch_date)) END
FROM market_feed

-- uses: landed_items
SELECT file_id, item_no, batch_date, is_newest,
    item ->> 'T' AS ticker,
    try_cast(item ->> 'v' AS DOUBLE) AS volume,
    try_cast(item ->> 'vw' AS DOUBLE) AS vwap,
    try_cast(item ->> 'o' AS DOUBLE) AS open_price,
    try_cast(item ->> 'c' AS DOUBLE) AS close_price,
    try_cast(item ->> 'h' AS DOUBLE) AS high_price,
    try_cast(item ->> 'l' AS DOUBLE) AS low_price,
    try_cast(item ->> 't' AS BIGINT) AS epoch_ms,
    try_cast(item ->> 'n' AS BIGINT) AS n_trades,
    try_cast(item ->> 'otc' AS BOOLEAN) AS is_otc
FROM landed_items
WHERE feed = 'bars'

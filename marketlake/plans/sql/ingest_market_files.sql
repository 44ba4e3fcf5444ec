-- uses: landed_items
SELECT file_id, item_no, batch_date,
    item ->> 'market_type' AS market_type,
    item ->> 'region' AS region_name,
    item ->> 'primary_exchanges' AS primary_exchanges,
    item ->> 'local_open' AS local_open,
    item ->> 'local_close' AS local_close,
    item ->> 'current_status' AS current_status,
    item ->> 'notes' AS notes
FROM landed_items
WHERE feed = 'markets'

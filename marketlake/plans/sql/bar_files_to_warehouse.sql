-- uses: landed_bars
SELECT * FROM (
    SELECT file_id, item_no, batch_date, ticker, company_id,
        try_cast(round_even(volume, 0) AS BIGINT) AS volume, vwap, open_price, close_price,
        high_price, low_price, epoch_ms, n_trades, coalesce(is_otc, false) AS is_otc
    FROM landed_bars
    JOIN (SELECT ticker, max(company_id) AS company_id FROM dim_companies GROUP BY ticker)
        USING (ticker)
    WHERE is_newest
)
WHERE COLUMNS(*) IS NOT NULL

-- uses: last_delta
SELECT * EXCLUDE (listing_id, run_date)
FROM last_delta
ANTI JOIN (SELECT ticker, is_delisted, loaded_at::DATE AS run_date FROM dim_companies)
    USING (ticker, is_delisted, run_date)
WHERE currency IS NOT NULL AND exchange_name IS NOT NULL AND region_name IS NOT NULL

-- uses: last_delta
SELECT * EXCLUDE (listing_id, run_date) FROM last_delta

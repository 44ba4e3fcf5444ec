-- uses: landed_bars
SELECT * EXCLUDE (is_newest) FROM landed_bars

-- uses: current_versions
SELECT is_delisted, count(*) AS n_companies FROM current_versions GROUP BY is_delisted

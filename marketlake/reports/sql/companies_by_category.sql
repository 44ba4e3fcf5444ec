-- uses: current_versions
SELECT category, count(*) AS n_companies FROM current_versions GROUP BY category

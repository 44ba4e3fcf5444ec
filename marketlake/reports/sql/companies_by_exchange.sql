-- uses: current_versions
SELECT exchange_name, count(*) AS n_companies FROM current_versions GROUP BY exchange_name

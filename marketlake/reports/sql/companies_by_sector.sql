-- uses: current_versions
SELECT industry_sector, count(*) AS n_companies FROM current_versions GROUP BY industry_sector

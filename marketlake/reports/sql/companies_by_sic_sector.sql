-- uses: current_versions
SELECT sic_sector, count(*) AS n_companies FROM current_versions GROUP BY sic_sector

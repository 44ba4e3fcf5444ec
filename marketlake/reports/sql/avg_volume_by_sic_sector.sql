-- uses: current_versions
SELECT sic_sector, round(avg(volume)) AS avg_volume
FROM fact_candles JOIN current_versions USING (company_id)
GROUP BY sic_sector

-- uses: current_versions
SELECT industry_sector, round(avg(volume)) AS avg_volume
FROM fact_candles JOIN current_versions USING (company_id)
GROUP BY industry_sector

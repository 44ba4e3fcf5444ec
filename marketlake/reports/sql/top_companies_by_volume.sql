-- uses: current_versions
SELECT company_name, sum(volume)::BIGINT AS total_volume, sum(n_trades)::BIGINT AS total_trades
FROM fact_candles JOIN current_versions USING (company_id)
GROUP BY company_name
ORDER BY total_volume DESC, company_name NULLS LAST
LIMIT 10

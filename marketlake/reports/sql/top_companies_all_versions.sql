-- uses: current_versions
SELECT now.company_name, sum(volume)::BIGINT AS total_volume,
    sum(n_trades)::BIGINT AS total_trades
FROM fact_candles
JOIN dim_companies USING (company_id)
JOIN current_versions AS now USING (ticker)
GROUP BY now.company_name
ORDER BY total_volume DESC, now.company_name NULLS LAST
LIMIT 10

-- uses: dated_candles, current_versions
SELECT 3 - bit_count(grouping(month_start, exchange_name, industry_sector))::INT AS depth,
    month_start, exchange_name, industry_sector, count(*) AS n_candles,
    count(DISTINCT ticker) AS n_tickers, sum(volume)::BIGINT AS total_volume,
    sum(volume * vwap) AS turnover
FROM (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, now.exchange_name,
        now.industry_sector, ticker, volume, vwap
    FROM dated_candles
    JOIN dim_companies USING (company_id)
    JOIN current_versions AS now USING (ticker)
)
GROUP BY ROLLUP (month_start, exchange_name, industry_sector)
HAVING count(*) > 0

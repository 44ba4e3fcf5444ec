-- uses: daily_bars, current_versions
WITH gains AS (
    SELECT ticker, date_trunc('quarter', trade_date)::DATE AS quarter_start,
        arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS gain
    FROM daily_bars
    GROUP BY ticker, quarter_start
    HAVING count(*) > 1
)
SELECT quarter_start, industry_name, industry_sector, count(*) AS n_tickers,
    median(gain) AS median_gain, market_gain,
    median_gain > 1e-9 AND median_gain - market_gain > 1e-9 AS is_promising
FROM gains
JOIN current_versions USING (ticker)
JOIN (SELECT quarter_start, median(gain) AS market_gain FROM gains GROUP BY quarter_start)
    USING (quarter_start)
GROUP BY quarter_start, industry_name, industry_sector, market_gain

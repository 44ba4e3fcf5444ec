-- uses: daily_bars, current_versions
SELECT period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start, industry_sector,
    count(*) AS n_returns, avg(daily_return) AS mean_return,
    avg((daily_return > 0)::INT) AS rising_share,
    (dense_rank() OVER (
        PARTITION BY period_kind, period_start ORDER BY round(mean_return, 9) DESC
    ))::INT AS rank_no
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM daily_bars WHERE bar_no > 1)
JOIN current_versions USING (ticker)
GROUP BY period_kind, period_start, industry_sector

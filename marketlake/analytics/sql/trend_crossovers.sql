-- uses: moving_means
SELECT ticker, trade_date, CASE WHEN mean_5 > mean_20 THEN 'up' ELSE 'down' END AS trend,
    mean_5, mean_20
FROM moving_means
WHERE abs(mean_5 - mean_20) > mean_20 * 1e-9
QUALIFY trend <> lag(trend) OVER (PARTITION BY ticker ORDER BY trade_date)

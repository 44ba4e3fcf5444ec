-- uses: daily_bars
SELECT ticker, count(*) AS n_bars, regr_slope(close_price, bar_no) AS slope,
    regr_intercept(close_price, bar_no) AS intercept,
    intercept + slope * (n_bars + 1) AS next_close,
    CASE WHEN count(DISTINCT close_price) > 1 THEN regr_r2(close_price, bar_no) END AS r_squared
FROM daily_bars
GROUP BY ticker
HAVING n_bars > 1

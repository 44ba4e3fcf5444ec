-- uses: daily_bars
WITH bars AS (
    SELECT *, 1 - close_price / max(close_price) OVER history AS drawdown,
        count(*) FILTER (daily_return <= 0) OVER history AS run_no
    FROM daily_bars
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, count(*) AS n_bars,
    arg_max(close_price, trade_date) / arg_min(close_price, trade_date) - 1 AS total_return,
    stddev_samp(daily_return) AS volatility, max(drawdown) AS max_drawdown,
    max(n_gains) AS longest_rise
FROM (
    SELECT *, count(*) FILTER (daily_return > 0) OVER (PARTITION BY ticker, run_no) AS n_gains
    FROM bars
)
GROUP BY ticker

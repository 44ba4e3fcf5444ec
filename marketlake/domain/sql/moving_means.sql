-- uses: daily_bars
SELECT ticker, trade_date, close_price, daily_return,
    CASE WHEN bar_no >= 5 THEN avg(close_price) OVER (history ROWS 4 PRECEDING) END AS mean_5,
    CASE WHEN bar_no >= 20 THEN avg(close_price) OVER (history ROWS 19 PRECEDING) END AS mean_20
FROM daily_bars
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)

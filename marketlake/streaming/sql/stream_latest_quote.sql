-- uses: bars
SELECT ticker, trade_date AS last_date, close_price AS last_close,
    lag(trade_date) OVER history AS previous_date,
    lag(close_price) OVER history AS previous_close,
    last_close / previous_close - 1 AS daily_return
FROM (
    SELECT * FROM bars
    WHERE ticker IS NOT NULL AND epoch_ms IS NOT NULL AND close_price > 0
    QUALIFY seq = max(seq) OVER (PARTITION BY ticker, trade_date)
)
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY lead(trade_date) OVER history IS NULL

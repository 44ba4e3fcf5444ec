-- uses: dated_candles
SELECT *,
    row_number() OVER history AS bar_no,
    close_price / lag(close_price) OVER history - 1 AS daily_return
FROM (
    SELECT ticker, trade_date, vwap, open_price, close_price, high_price, low_price, volume,
        n_trades
    FROM dated_candles JOIN dim_companies USING (company_id)
    WHERE close_price > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY candle_id DESC) = 1
)
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)

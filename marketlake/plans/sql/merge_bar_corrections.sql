-- uses: loading_bars, dated_candles
SELECT ticker, trade_date, volume, vwap, open_price, close_price, high_price, low_price, n_trades,
    coalesce(is_otc, false) AS is_otc,
    CASE WHEN seq IS NULL THEN 'kept'
        WHEN count(candle_id) OVER same_day = 0 THEN 'inserted'
        ELSE 'replaced' END AS outcome,
    count(*) OVER same_day - 1 AS n_superseded
FROM (
    SELECT * FROM loading_bars
    UNION ALL BY NAME
    SELECT dated_candles.*, ticker FROM dated_candles JOIN dim_companies USING (company_id)
)
WINDOW same_day AS (PARTITION BY ticker, trade_date)
QUALIFY row_number() OVER (same_day ORDER BY seq DESC NULLS LAST, candle_id DESC) = 1

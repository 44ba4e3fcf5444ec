SELECT candle_id, company_id, volume, vwap, open_price, close_price, high_price, low_price,
    epoch_ms(epoch_ms) AS bar_time, n_trades, coalesce(is_otc, false) AS is_otc
FROM fact_candles

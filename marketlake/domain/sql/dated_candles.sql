SELECT *, epoch_ms(epoch_ms)::DATE AS trade_date FROM fact_candles

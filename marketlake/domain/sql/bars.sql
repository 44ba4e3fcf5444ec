SELECT DISTINCT *, epoch_ms(epoch_ms)::DATE AS trade_date FROM bar_feed

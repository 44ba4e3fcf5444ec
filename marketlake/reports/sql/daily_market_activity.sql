-- uses: dated_candles
SELECT trade_date, sum(volume)::BIGINT AS total_volume, sum(n_trades)::BIGINT AS total_trades,
    count(*) FILTER (is_otc) AS n_otc
FROM dated_candles
GROUP BY trade_date

-- uses: bars
SELECT trade_date, count(*) AS n_tickers, sum(volume) AS total_volume,
    sum(n_trades)::BIGINT AS total_trades, count(*) FILTER (is_otc) AS n_otc
FROM (
    SELECT * FROM bars
    WHERE COLUMNS('ticker|epoch_ms|volume|n_trades') IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY ticker, trade_date)
)
GROUP BY trade_date

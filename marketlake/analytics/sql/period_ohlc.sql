-- uses: daily_bars
SELECT ticker, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
    sum(vwap * volume) / nullif(sum(volume), 0) AS vwap,
    arg_min(open_price, trade_date) AS open_price,
    arg_max(close_price, trade_date) AS close_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    sum(volume)::BIGINT AS volume, sum(n_trades)::BIGINT AS n_trades, count(*) AS n_bars
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM daily_bars)
GROUP BY ticker, period_kind, period_start

-- uses: daily_bars
SELECT trade_date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
    (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, ticker))::INT
        AS rank_no,
    ticker, daily_return, close_price, volume
FROM daily_bars
WHERE daily_return <> 0
QUALIFY rank_no <= 10

-- uses: daily_bars
WITH forward(more, fewer) AS (
    VALUES (3, 2), (5, 2)
    UNION ALL SELECT unnest([2, 3, 4, 5, 6, 7, 8, 10, 15, 20, 25, 30, 40, 50, 100]), 1
), splits(new_shares, old_shares) AS (
    SELECT more, fewer FROM forward UNION ALL SELECT fewer, more FROM forward
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM daily_bars
)
SELECT ticker, trade_date, previous_close, open_price,
    new_shares::BIGINT AS new_shares, old_shares::BIGINT AS old_shares
FROM numbered
JOIN (SELECT ticker, day_no + 1 AS day_no, close_price AS previous_close FROM numbered)
    USING (ticker, day_no)
JOIN splits ON abs(previous_close / nullif(open_price, 0) * old_shares / new_shares - 1) <= 0.03

-- uses: daily_bars
WITH RECURSIVE smoothed AS (
    SELECT ticker, trade_date, bar_no, close_price, close_price AS ema_5, close_price AS ema_20,
        0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM daily_bars WHERE bar_no = 1
    UNION ALL
    SELECT bar.ticker, bar.trade_date, bar.bar_no, bar.close_price,
        ema_5 + 2 / 6 * (bar.close_price - ema_5),
        ema_20 + 2 / 21 * (bar.close_price - ema_20),
        gain * 13 / 14 + greatest(bar.close_price - earlier.close_price, 0) / 14,
        loss * 13 / 14 + greatest(earlier.close_price - bar.close_price, 0) / 14
    FROM smoothed AS earlier
    JOIN daily_bars AS bar ON bar.ticker = earlier.ticker AND bar.bar_no = earlier.bar_no + 1
)
SELECT ticker, trade_date, ema_5, ema_20, 100 * gain / nullif(gain + loss, 0) AS strength
FROM smoothed

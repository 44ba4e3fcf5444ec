-- uses: daily_bars
SELECT ticker, count(*) AS n_bars,
    CASE WHEN count(DISTINCT volume) > 1 AND count(DISTINCT close_price) > 1
        THEN corr(volume, close_price) END AS corr_price,
    CASE WHEN count(DISTINCT volume) FILTER (bar_no > 1) > 1
            AND count(DISTINCT abs(daily_return)) > 1
        THEN corr(volume, abs(daily_return)) END AS corr_move
FROM daily_bars
GROUP BY ticker

-- uses: bars
SELECT seq, rule_name
FROM (
    UNPIVOT (
        SELECT seq,
            ticker IS NULL OR volume + vwap + open_price + close_price + high_price + low_price
                + epoch_ms + n_trades IS NULL AS incomplete,
            ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM dim_companies)
                AS unknown_ticker,
            ticker IS NOT NULL AND trade_date IS NOT NULL
                AND seq > min(seq) OVER (PARTITION BY ticker, trade_date) AS repeated_bar,
            least(vwap, open_price, close_price, high_price, low_price) <= 0 AS bad_price,
            greatest(open_price, close_price, low_price) > high_price
                OR least(open_price, close_price) < low_price AS bad_range,
            volume < 0 OR n_trades < 0 AS negative_count
        FROM bars
    ) ON COLUMNS(* EXCLUDE (seq)) INTO NAME rule_name VALUE is_broken
)
WHERE is_broken

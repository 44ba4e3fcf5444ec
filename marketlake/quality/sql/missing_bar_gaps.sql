-- uses: dated_candles
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_days
FROM (
    SELECT ticker, trade_date AS present,
        lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS present_again
    FROM dated_candles JOIN dim_companies USING (company_id)
)
JOIN (SELECT DISTINCT trade_date FROM dated_candles)
    ON present < trade_date AND trade_date < present_again
GROUP BY ticker, present

-- uses: bars
SELECT bars.* REPLACE (
        try_cast(round_even(volume, 0) AS BIGINT) AS volume, coalesce(is_otc, false) AS is_otc
    ),
    company_id
FROM bars
JOIN (SELECT ticker, max(company_id) AS company_id FROM dim_companies GROUP BY ticker)
    USING (ticker)
WHERE try_cast(volume AS BIGINT) IS NOT NULL
    AND COLUMNS('^(vwap|.*_price|epoch_ms|n_trades)$') IS NOT NULL

-- uses: bars, news_items
SELECT ticker, count(*) FILTER (is_bar) AS n_bars, count(*) FILTER (NOT is_bar) AS n_entries,
    min(batch_date) AS first_batch, max(batch_date) AS last_batch,
    ticker IN (SELECT ticker FROM company_feed WHERE ticker IS NOT NULL) AS in_company_feed
FROM (
    SELECT ticker, batch_date, true AS is_bar FROM bars
    UNION ALL
    SELECT unnest(ticker_sentiment).ticker, batch_date, false FROM news_items
)
ANTI JOIN dim_companies USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker

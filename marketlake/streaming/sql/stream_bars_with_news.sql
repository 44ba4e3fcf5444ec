-- uses: bars, mentions
SELECT bar.ticker, bar.epoch_ms, close_price, count(entry_no) AS n_mentions,
    avg(sentiment_score) AS mean_sentiment
FROM (
    SELECT * FROM bars SEMI JOIN dim_companies USING (ticker)
    WHERE epoch_ms IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY ticker, epoch_ms)
) AS bar
LEFT JOIN mentions
    ON mentions.ticker = bar.ticker
    AND epoch_ms(published_at) > bar.epoch_ms - 86400000 AND epoch_ms(published_at) <= bar.epoch_ms
GROUP BY bar.ticker, bar.epoch_ms, close_price

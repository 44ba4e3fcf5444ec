-- uses: loading_bars, articles
SELECT table_name, reject_reason, count(*) AS n_rows, min(batch_date) AS first_batch,
    max(batch_date) AS last_batch
FROM (
    SELECT 'rejected_bars' AS table_name, batch_date,
        CASE WHEN ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM dim_companies)
                THEN 'unknown_ticker'
            WHEN ticker IS NULL OR volume + vwap + open_price + close_price + high_price
                + low_price + epoch_ms + n_trades IS NULL THEN 'incomplete'
            ELSE 'volume_out_of_range' END AS reject_reason
    FROM bars ANTI JOIN loading_bars USING (seq)
    UNION ALL
    SELECT 'rejected_news', batch_date,
        CASE WHEN title || url || time_published || overall_sentiment_label IS NULL
            OR overall_sentiment_score IS NULL THEN 'incomplete' ELSE 'bad_time' END
    FROM news_items ANTI JOIN articles USING (seq)
    UNION ALL
    SELECT 'rejected_tags', batch_date,
        CASE WHEN entry.topic IS NULL THEN 'no_topic'
            WHEN isfinite(try_cast(entry.relevance_score AS DOUBLE)) IS NOT TRUE
                THEN 'bad_relevance' END
    FROM (SELECT batch_date, unnest(topics) AS entry FROM articles)
    UNION ALL
    SELECT 'rejected_mentions', batch_date,
        CASE WHEN entry.ticker IS NULL THEN 'no_ticker'
            WHEN entry.ticker NOT IN (SELECT ticker FROM dim_companies) THEN 'unknown_ticker'
            WHEN entry.ticker_sentiment_label IS NULL THEN 'no_label'
            WHEN isfinite(try_cast(entry.relevance_score AS DOUBLE)) IS NOT TRUE
                THEN 'bad_relevance'
            WHEN isfinite(try_cast(entry.ticker_sentiment_score AS DOUBLE)) IS NOT TRUE
                THEN 'bad_sentiment' END
    FROM (SELECT batch_date, unnest(ticker_sentiment) AS entry FROM articles)
)
WHERE reject_reason IS NOT NULL
GROUP BY table_name, reject_reason

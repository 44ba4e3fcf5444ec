-- uses: articles
SELECT * EXCLUDE (entry), entry.ticker AS ticker,
    try_cast(entry.relevance_score AS DOUBLE) AS relevance_score,
    try_cast(entry.ticker_sentiment_score AS DOUBLE) AS sentiment_score,
    entry.ticker_sentiment_label AS sentiment_label
FROM (
    SELECT *, unnest(ticker_sentiment) AS entry,
        (generate_subscripts(ticker_sentiment, 1) - 1)::INT AS entry_no
    FROM articles
)
WHERE entry.ticker IN (SELECT ticker FROM dim_companies)
    AND sentiment_label IS NOT NULL AND isfinite(relevance_score) AND isfinite(sentiment_score)

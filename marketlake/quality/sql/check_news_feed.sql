-- uses: news_items
SELECT seq, rule_name, n_faults
FROM (
    UNPIVOT (
        SELECT seq,
            (overall_sentiment_score IS NULL
                OR title || url || time_published || overall_sentiment_label IS NULL)::BIGINT
                AS incomplete,
            (time_published IS NOT NULL AND published_at IS NULL)::BIGINT AS bad_time,
            (url IS NOT NULL AND seq > min(seq) OVER (PARTITION BY url))::BIGINT AS repeated_url,
            len(topics) - len([
                entry FOR entry IN topics
                IF entry.topic IS NOT NULL AND isfinite(try_cast(entry.relevance_score AS DOUBLE))
            ]) AS bad_topic,
            len(ticker_sentiment) - len([
                entry FOR entry IN ticker_sentiment
                IF entry.ticker IS NOT NULL AND entry.ticker_sentiment_label IS NOT NULL
                    AND isfinite(try_cast(entry.relevance_score AS DOUBLE))
                    AND isfinite(try_cast(entry.ticker_sentiment_score AS DOUBLE))
            ]) AS bad_mention
        FROM news_items
    ) ON COLUMNS(* EXCLUDE (seq)) INTO NAME rule_name VALUE n_faults
)
WHERE n_faults > 0

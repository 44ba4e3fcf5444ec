-- uses: chosen_news
SELECT file_id, item_no, batch_date, url,
    try_strptime(time_published, '%Y%m%dT%H%M%S') AS published_at,
    (
        SELECT count(*) FROM unnest(topics) AS entries (entry)
        WHERE entry.topic IS NOT NULL AND isfinite(entry.relevance_score)
    ) AS n_topic_facts,
    (
        SELECT count(*) FROM unnest(ticker_sentiment) AS entries (entry)
        WHERE entry.ticker IN (SELECT ticker FROM dim_companies)
            AND entry.ticker_sentiment_label IS NOT NULL
            AND isfinite(entry.relevance_score) AND isfinite(entry.ticker_sentiment_score)
    ) AS n_company_facts
FROM chosen_news
WHERE title IS NOT NULL AND url IS NOT NULL AND overall_sentiment_label IS NOT NULL
    AND isfinite(overall_sentiment_score)
    AND strftime(published_at, '%Y%m%dT%H%M%S') = time_published

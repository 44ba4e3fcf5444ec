-- uses: landed_bars, chosen_news, current_versions
WITH candles AS (
    SELECT * FROM (
        SELECT * EXCLUDE (is_otc) REPLACE (try_cast(round_even(volume, 0) AS BIGINT) AS volume)
        FROM landed_bars
        JOIN (SELECT ticker, max(company_id) AS company_id FROM dim_companies GROUP BY ticker)
            USING (ticker)
    )
    WHERE COLUMNS(*) IS NOT NULL
), articles AS (
    SELECT * FROM chosen_news
    WHERE title IS NOT NULL AND url IS NOT NULL AND overall_sentiment_label IS NOT NULL
        AND isfinite(overall_sentiment_score)
        AND strftime(try_strptime(time_published, '%Y%m%dT%H%M%S'), '%Y%m%dT%H%M%S') = time_published
), tags AS (
    SELECT *, generate_subscripts(topics, 1) AS place, unnest(topics, recursive := true) FROM articles
), mentions AS (
    SELECT *, generate_subscripts(ticker_sentiment, 1) AS place,
        unnest(ticker_sentiment, recursive := true)
    FROM articles
)
SELECT 'fact_candles' AS table_name, file_id, item_no, 0 AS entry_no, batch_date, company_id,
    NULL::VARCHAR AS topic_name, close_price AS measure
FROM candles
UNION ALL
SELECT 'dim_news', file_id, item_no, 0, batch_date, NULL, NULL, overall_sentiment_score FROM articles
UNION ALL
SELECT 'fact_news_topics', file_id, item_no, place::INT - 1, batch_date, NULL, topic, relevance_score
FROM tags WHERE topic IS NOT NULL AND isfinite(relevance_score)
UNION ALL
SELECT 'fact_news_companies', file_id, item_no, place::INT - 1, batch_date, company_id, NULL,
    relevance_score
FROM mentions JOIN current_versions USING (ticker)
WHERE ticker_sentiment_label IS NOT NULL AND isfinite(relevance_score)
    AND isfinite(ticker_sentiment_score)

-- uses: landed_items
SELECT file_id, item_no, batch_date, folder, page_no,
    item ->> 'title' AS title,
    item ->> 'url' AS url,
    item ->> 'time_published' AS time_published,
    from_json(item -> 'authors', '["VARCHAR"]') AS authors,
    item ->> 'summary' AS summary,
    item ->> 'source' AS source_name,
    nullif(try_cast(item ->> 'overall_sentiment_score' AS DOUBLE), 'NaN')
        AS overall_sentiment_score,
    item ->> 'overall_sentiment_label' AS overall_sentiment_label,
    [
        CASE WHEN json_type(entry) = 'OBJECT' THEN {
            'topic': (entry ->> 'topic'),
            'relevance_score': nullif(try_cast(entry ->> 'relevance_score' AS DOUBLE), 'NaN')
        } END
        FOR entry IN from_json(item -> 'topics', '["JSON"]')
    ] AS topics,
    [
        CASE WHEN json_type(entry) = 'OBJECT' THEN {
            'ticker': (entry ->> 'ticker'),
            'relevance_score': nullif(try_cast(entry ->> 'relevance_score' AS DOUBLE), 'NaN'),
            'ticker_sentiment_score':
                nullif(try_cast(entry ->> 'ticker_sentiment_score' AS DOUBLE), 'NaN'),
            'ticker_sentiment_label': (entry ->> 'ticker_sentiment_label')
        } END
        FOR entry IN from_json(item -> 'ticker_sentiment', '["JSON"]')
    ] AS ticker_sentiment
FROM landed_items
WHERE feed = 'news'

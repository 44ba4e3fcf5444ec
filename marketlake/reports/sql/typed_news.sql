-- uses: articles
SELECT seq, published_at, source_name, overall_sentiment_score AS sentiment_score,
    overall_sentiment_label AS sentiment_label
FROM articles

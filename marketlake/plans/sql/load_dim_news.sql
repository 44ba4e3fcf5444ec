-- uses: articles
SELECT seq, batch_date, title, url, published_at, authors, summary, source_name,
    overall_sentiment_score AS sentiment_score, overall_sentiment_label AS sentiment_label
FROM articles

-- uses: tags
SELECT topic_name, published_date, count(*) AS n_tags, count(DISTINCT seq) AS n_articles,
    sum(relevance_score * overall_sentiment_score) / nullif(sum(relevance_score), 0) AS sentiment
FROM tags
GROUP BY topic_name, published_date

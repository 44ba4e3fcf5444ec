-- uses: tags
SELECT topic_name, time_bucket(INTERVAL 6 HOURS, published_at) - to_hours(shift) AS span_start,
    count(*) AS n_tags,
    sum(relevance_score * overall_sentiment_score) / nullif(sum(relevance_score), 0) AS sentiment
FROM (SELECT *, unnest([0, 6, 12, 18]) AS shift FROM tags)
GROUP BY topic_name, span_start

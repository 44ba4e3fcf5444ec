-- uses: articles
SELECT * EXCLUDE (entry), entry.topic AS topic_name,
    try_cast(entry.relevance_score AS DOUBLE) AS relevance_score
FROM (
    SELECT *, unnest(topics) AS entry, (generate_subscripts(topics, 1) - 1)::INT AS entry_no
    FROM articles
)
WHERE topic_name IS NOT NULL AND isfinite(relevance_score)

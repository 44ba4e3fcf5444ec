SELECT DISTINCT entry.topic AS topic_name
FROM (SELECT unnest(topics) AS entry FROM news_feed)
WHERE topic_name IS NOT NULL

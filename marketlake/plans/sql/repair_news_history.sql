WITH articles AS (
    SELECT news_id,
        CASE WHEN title IS NULL OR url IS NULL OR published_at IS NULL THEN news_id
            ELSE min(news_id) OVER (PARTITION BY title, url, published_at) END AS article
    FROM dim_news
)
SELECT 'dim_news' AS table_name, article AS row_id, article AS news_id, count(*) - 1 AS n_merged
FROM articles GROUP BY article
UNION ALL
SELECT 'fact_news_topics', min(news_topic_id), article, count(*) - 1
FROM fact_news_topics JOIN articles USING (news_id) JOIN dim_topics USING (topic_id)
GROUP BY article, topic_name
UNION ALL
SELECT 'fact_news_companies', min(news_company_id), article, count(*) - 1
FROM fact_news_companies JOIN articles USING (news_id) JOIN dim_companies USING (company_id)
GROUP BY article, ticker

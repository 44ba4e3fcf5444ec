-- uses: articles
SELECT hour(published_at)::INT AS hour_of_day, count(*) AS n_articles
FROM articles
GROUP BY hour_of_day

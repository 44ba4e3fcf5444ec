-- uses: articles
SELECT source_name, count(*) AS n_articles FROM articles GROUP BY source_name

-- uses: articles, tags, mentions
SELECT seq, batch_date, url, published_at,
    (SELECT count(*) FROM tags WHERE tags.seq = articles.seq) AS n_tags,
    (SELECT count(*) FROM mentions WHERE mentions.seq = articles.seq) AS n_mentions
FROM articles

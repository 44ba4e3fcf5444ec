-- uses: articles
WITH RECURSIVE links AS (
    SELECT a.seq, b.seq AS other FROM articles AS a JOIN articles AS b USING (title)
    WHERE title <> ''
    UNION
    SELECT a.seq, b.seq FROM articles AS a JOIN articles AS b USING (url)
    WHERE url <> ''
), reachable AS (
    SELECT seq, seq AS other FROM articles
    UNION
    SELECT reachable.seq, links.other FROM reachable JOIN links ON links.seq = reachable.other
)
SELECT seq, story_seq, count(*) OVER story AS n_articles,
    min(published_at) OVER story AS first_published_at
FROM articles JOIN (SELECT seq, min(other) AS story_seq FROM reachable GROUP BY seq) USING (seq)
WINDOW story AS (PARTITION BY story_seq)

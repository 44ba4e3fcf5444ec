-- uses: mentions
WITH gaps AS (
    SELECT *,
        published_at - lag(published_at) OVER (PARTITION BY ticker ORDER BY published_at) AS gap
    FROM mentions
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 60 MINUTES) OVER (PARTITION BY ticker ORDER BY published_at)
            AS burst_no
    FROM gaps
)
SELECT ticker, min(published_at) AS burst_start, max(published_at) AS burst_end,
    count(*) AS n_mentions, avg(sentiment_score) AS mean_sentiment
FROM numbered
GROUP BY ticker, burst_no

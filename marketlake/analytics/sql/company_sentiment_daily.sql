-- uses: mentions
SELECT DISTINCT ON (ticker, published_date) ticker, published_date,
    count(*) OVER one_day AS n_mentions,
    sum(relevance_score * sentiment_score) OVER one_day
        / nullif(sum(relevance_score) OVER one_day, 0) AS sentiment,
    count(*) OVER seven_days AS n_mentions_7d,
    sum(relevance_score * sentiment_score) OVER seven_days
        / nullif(sum(relevance_score) OVER seven_days, 0) AS sentiment_7d
FROM mentions
WINDOW one_day AS (PARTITION BY ticker, published_date),
    seven_days AS (PARTITION BY ticker ORDER BY published_date RANGE INTERVAL 6 DAYS PRECEDING)

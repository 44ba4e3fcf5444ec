-- uses: mentions
WITH named AS (
    SELECT seq, ticker, count(*) OVER (PARTITION BY ticker) AS n_own
    FROM (SELECT DISTINCT seq, ticker FROM mentions)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_articles,
    count(*) / (a.n_own + b.n_own - count(*)) AS overlap
FROM named AS a JOIN named AS b ON a.seq = b.seq AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.n_own, b.n_own

-- uses: mentions, daily_bars
SELECT source_name, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT sentiment_score) > 1 AND count(DISTINCT daily_return) > 1
        THEN corr(sentiment_score, daily_return) END AS correlation
FROM mentions
ASOF JOIN daily_bars AS bar ON bar.ticker = mentions.ticker AND published_date < trade_date
WHERE daily_return IS NOT NULL
GROUP BY source_name

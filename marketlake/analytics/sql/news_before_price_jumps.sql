-- uses: mentions, daily_bars
SELECT bar.ticker, trade_date, daily_return, count(seq) AS n_mentions,
    first(url ORDER BY relevance_score DESC, seq) AS top_url
FROM daily_bars AS bar
LEFT JOIN mentions
    ON mentions.ticker = bar.ticker AND published_date BETWEEN trade_date - 3 AND trade_date
WHERE abs(daily_return) > 0.05
GROUP BY bar.ticker, trade_date, daily_return

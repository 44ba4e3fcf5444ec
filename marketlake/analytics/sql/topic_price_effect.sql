-- uses: tags, mentions, daily_bars
SELECT topic_name, count(*) AS n_events, avg(daily_return) AS mean_return
FROM (
    SELECT DISTINCT seq, topic_name, ticker, tags.published_date FROM tags JOIN mentions USING (seq)
) AS event
ASOF JOIN daily_bars AS bar ON bar.ticker = event.ticker AND published_date < trade_date
WHERE daily_return IS NOT NULL
GROUP BY topic_name

-- uses: loading_bars, articles, tags, mentions
SELECT * FROM (VALUES
    ('dim_companies', (SELECT count(*) FROM dim_companies)),
    ('fact_candles', (SELECT count(*) FROM fact_candles) + (SELECT count(*) FROM loading_bars)),
    ('dim_time', (
        SELECT count(batch_date) FROM (
            SELECT batch_date FROM fact_candles
            UNION SELECT batch_date FROM bar_feed
            UNION SELECT batch_date FROM news_feed
        )
    )),
    ('dim_topics', (
        SELECT count(DISTINCT entry.topic) FROM (SELECT unnest(topics) AS entry FROM news_feed)
    )),
    ('dim_news', (SELECT count(*) FROM articles)),
    ('fact_news_topics', (SELECT count(*) FROM tags)),
    ('fact_news_companies', (SELECT count(*) FROM mentions))
) AS counts (table_name, n_rows)

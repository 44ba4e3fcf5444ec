SELECT * FROM (VALUES
    ('regions', (SELECT count(*) FROM master_regions)),
    ('exchanges', (SELECT count(*) FROM master_exchanges)),
    ('industries', (SELECT count(*) FROM master_industries)),
    ('sicindustries', (SELECT count(*) FROM master_sic_industries)),
    ('companies', (SELECT count(*) FROM master_companies)),
    ('dim_time', (SELECT count(DISTINCT batch_date) FROM fact_candles)),
    ('dim_companies', (SELECT count(*) FROM dim_companies)),
    ('fact_candles', (SELECT count(*) FROM fact_candles)),
    ('dim_topics', 0),
    ('dim_news', 0),
    ('fact_news_topics', 0),
    ('fact_news_companies', 0)
) AS counts (table_name, n_rows)

-- uses: bars, news_items, dated_candles
SELECT table_name, (batch_date - own_day)::INT AS delay_days, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM (
    SELECT 'bar_feed' AS table_name, batch_date, trade_date AS own_day FROM bars
    UNION ALL SELECT 'news_feed', batch_date, published_at::DATE FROM news_items
    UNION ALL SELECT 'fact_candles', batch_date, trade_date FROM dated_candles
)
GROUP BY table_name, delay_days

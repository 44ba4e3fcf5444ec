-- uses: loading_bars, articles, tags, mentions
SELECT batch_date,
    count(*) FILTER (kind = 'candle') AS n_candles,
    count(*) FILTER (kind = 'article') AS n_articles,
    count(*) FILTER (kind = 'tag') AS n_tags,
    count(*) FILTER (kind = 'mention') AS n_mentions,
    count(*) FILTER (kind = 'bar') - n_candles AS n_bars_dropped,
    count(*) FILTER (kind = 'item') - n_articles AS n_news_dropped
FROM (
    SELECT batch_date, 'bar' AS kind FROM bars
    UNION ALL SELECT batch_date, 'candle' FROM loading_bars
    UNION ALL SELECT batch_date, 'item' FROM news_items
    UNION ALL SELECT batch_date, 'article' FROM articles
    UNION ALL SELECT batch_date, 'tag' FROM tags
    UNION ALL SELECT batch_date, 'mention' FROM mentions
)
GROUP BY batch_date

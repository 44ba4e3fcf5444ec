-- uses: news_items
SELECT seq, batch_date, source_name, time_published
FROM news_items
WHERE time_published IS NOT NULL AND published_at IS NULL

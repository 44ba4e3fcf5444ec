-- uses: news_items
SELECT *, published_at::DATE AS published_date
FROM news_items
WHERE COLUMNS('^(title|url|overall_.*|published_at)$') IS NOT NULL

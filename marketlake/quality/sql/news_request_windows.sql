-- uses: news_items
WITH requests AS (
    SELECT batch_date, unnest([1, 2, 3]) AS page_no, batch_date + 1 AS run_date,
        strftime(batch_date, '%Y_%m_%d') AS file_label,
        strftime(batch_date, '%Y%m%dT') || unnest(['0000', '0000', '1201']) AS time_from,
        strftime(batch_date, '%Y%m%dT') || unnest(['2359', '1200', '2359']) AS time_to
    FROM (SELECT DISTINCT batch_date FROM news_feed)
)
SELECT requests.*, count(seq) AS n_items, count(seq) >= 1000 AS at_limit
FROM requests
LEFT JOIN news_items ON strftime(published_at, '%Y%m%dT%H%M') BETWEEN time_from AND time_to
GROUP BY ALL

SELECT * EXCLUDE (parsed),
    CASE WHEN strftime(parsed, '%Y%m%dT%H%M%S') = time_published AND year(parsed) > 0
        THEN parsed END AS published_at
FROM (SELECT DISTINCT *, try_strptime(time_published, '%Y%m%dT%H%M%S') AS parsed FROM news_feed)

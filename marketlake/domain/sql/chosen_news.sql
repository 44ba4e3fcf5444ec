-- uses: landed_news
SELECT *, count(*) FILTER (page_no = 1) OVER (PARTITION BY folder, batch_date) AS n_whole_day
FROM landed_news
QUALIFY CASE WHEN n_whole_day < 1000 THEN page_no = 1
    WHEN n_whole_day = 1000 THEN page_no IN (2, 3)
    ELSE page_no IN (1, 2, 3) END

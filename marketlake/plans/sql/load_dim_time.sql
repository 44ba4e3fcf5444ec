SELECT batch_date AS calendar_date, dayname(batch_date) AS day_of_week,
    monthname(batch_date) AS month_name, quarter(batch_date)::VARCHAR AS quarter_name,
    year(batch_date)::INT AS year_no, bool_and(is_new) AS is_new
FROM (
    SELECT batch_date, false AS is_new FROM fact_candles WHERE batch_date IS NOT NULL
    UNION SELECT batch_date, true FROM bar_feed
    UNION SELECT batch_date, true FROM news_feed
)
GROUP BY batch_date

-- uses: chosen_news
SELECT file_id, item_no, folder, batch_date, page_no, url, time_published FROM chosen_news

-- uses: landed_news
SELECT * EXCLUDE (folder, page_no) FROM landed_news

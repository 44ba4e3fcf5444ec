-- uses: finished_files
SELECT file_id, (generate_subscripts(items, 1) - 1)::INT AS item_no, batch_date, feed, folder,
    page_no, is_newest, unnest(items) AS item
FROM finished_files

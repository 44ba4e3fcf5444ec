-- uses: finished_files
SELECT file_id, landed_files.feed,
    CASE WHEN is_newest IS NULL THEN 'ignored'
        WHEN document IS NULL THEN 'corrupt'
        WHEN items IS NULL THEN 'no_array'
        WHEN len(items) = 0 THEN 'empty'
        ELSE 'ok' END AS status,
    len(items) AS n_records,
    coalesce(NOT is_newest, false) AS is_overtaken
FROM landed_files LEFT JOIN finished_files USING (file_id)
WHERE landed_files.feed IN ('markets', 'companies', 'bars', 'news')

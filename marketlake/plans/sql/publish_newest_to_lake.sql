-- uses: finished_files
SELECT feed, folder, file_id, batch_date,
    CASE WHEN feed = 'bars' AND json_type(document) = 'OBJECT' AND (document ->> 'results') IS NULL
        THEN 0 ELSE len(items) END AS n_records
FROM finished_files
WHERE is_newest AND feed IN ('news', 'bars', 'companies')

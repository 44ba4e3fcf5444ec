SELECT *,
    CASE WHEN json_valid(body) THEN body::JSON END AS document,
    CASE WHEN json_type(document) = 'ARRAY' THEN document
        WHEN feed = 'markets' THEN document -> 'markets'
        WHEN feed = 'bars' THEN document -> 'results'
        WHEN feed = 'news' THEN document -> 'feed'
    END AS content,
    CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END AS items,
    row_number() OVER (PARTITION BY feed, folder ORDER BY modified_at DESC, file_id DESC) = 1
        AS is_newest
FROM landed_files
WHERE ends_with(file_name, '.json')

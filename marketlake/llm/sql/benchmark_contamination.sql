WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, coalesce(text, '') AS text FROM documents
    UNION
    SELECT 'item', item_id, coalesce(text, '') FROM benchmark
), words AS MATERIALIZED (
    SELECT *, row_number() OVER () AS no,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), widths AS (
    SELECT list(DISTINCT least(len(words), 5)) AS widths FROM words
    WHERE kind = 'item' AND len(words) > 0
), cuts AS (
    SELECT kind, no, words,
        unnest(if(kind = 'item', [least(len(words), 5)], (SELECT widths FROM widths))) AS width
    FROM words WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT kind, no, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS shingle
    FROM cuts
), item_shingles AS (
    SELECT *, count(*) OVER (PARTITION BY no) AS size FROM shingles WHERE kind = 'item'
), leaks AS (
    SELECT document.no, count(*) / item.size AS containment
    FROM shingles AS document JOIN item_shingles AS item USING (shingle)
    WHERE document.kind = 'document'
    GROUP BY document.no, item.no, item.size
    HAVING containment >= 0.5 OR count(*) >= 4
), found AS (
    SELECT id, text, count(*) AS n_items, max(containment) AS containment
    FROM leaks JOIN words USING (no) GROUP BY id, text
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
    coalesce(containment, 0) AS containment
FROM documents LEFT JOIN found ON id IS NOT DISTINCT FROM doc_id AND found.text = documents.text

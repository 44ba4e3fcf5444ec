-- The statistics and the fixed rules. The learned verdict is beyond SQL.
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS no, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT no, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts
), repeated AS (
    SELECT no, start FROM windows QUALIFY count(*) OVER (PARTITION BY no, three) > 1
), covered AS (
    SELECT no, count(DISTINCT place) AS n_covered
    FROM (SELECT no, unnest([start, start + 1, start + 2]) AS place FROM repeated) GROUP BY no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (no)

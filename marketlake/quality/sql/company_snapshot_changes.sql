-- uses: filled_companies
WITH steps AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS earlier_date
    FROM (SELECT DISTINCT batch_date FROM company_feed)
    QUALIFY earlier_date IS NOT NULL
), listings AS (
    SELECT batch_date AS snapshot_date, ticker, is_delisted,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (seq, batch_date, ticker, is_delisted)))) AS fields
    FROM filled_companies
    WHERE ticker IS NOT NULL AND is_delisted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_date, ticker, is_delisted ORDER BY seq) = 1
)
SELECT batch_date, ticker, is_delisted,
    CASE WHEN older.fields IS NULL THEN 'added'
        WHEN newer.fields IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN list_sort([
        name FOR name IN json_keys(newer.fields)
        IF (newer.fields ->> name) IS DISTINCT FROM (older.fields ->> name)
    ]) ELSE [] END AS changed_fields
FROM (SELECT * FROM steps JOIN listings ON snapshot_date = batch_date) AS newer
FULL JOIN (SELECT * FROM steps JOIN listings ON snapshot_date = earlier_date) AS older
    USING (batch_date, ticker, is_delisted)
WHERE newer.fields IS DISTINCT FROM older.fields

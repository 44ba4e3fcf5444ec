-- uses: clean_companies
-- Goes through the distinct entries on offer one by one, carrying the list of those admitted.
WITH RECURSIVE offers AS (
    SELECT {'code': sic_id, 'names': [sic_industry, sic_sector]} AS offer,
        row_number() OVER (ORDER BY min(seq)) AS turn
    FROM clean_companies
    ANTI JOIN master_sic_industries AS same_code USING (sic_id)
    ANTI JOIN master_sic_industries AS same_names USING (sic_industry, sic_sector)
    WHERE sic_id IS NOT NULL AND sic_industry IS NOT NULL AND sic_sector IS NOT NULL
    GROUP BY sic_id, sic_industry, sic_sector
), turns AS (
    SELECT turn, [offer] AS admitted FROM offers WHERE turn = 1
    UNION ALL
    SELECT offers.turn,
        CASE WHEN list_contains([entry.code FOR entry IN admitted], offer.code)
                OR list_contains([entry.names FOR entry IN admitted], offer.names)
            THEN admitted ELSE list_append(admitted, offer) END
    FROM turns JOIN offers ON offers.turn = turns.turn + 1
)
SELECT sic_id, sic_industry, sic_sector, false AS is_new FROM master_sic_industries
UNION ALL
SELECT entry.code, entry.names[1], entry.names[2], true
FROM (SELECT unnest(arg_max(admitted, turn)) AS entry FROM turns)

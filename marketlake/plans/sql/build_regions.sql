-- uses: filled_markets
SELECT region_name, local_open, local_close, false AS is_new FROM master_regions
UNION ALL
SELECT region_name, local_open, local_close, true
FROM filled_markets ANTI JOIN master_regions USING (region_name)
WHERE length(region_name) <= 50
    AND regexp_full_match(COLUMNS('local_'), '([01][0-9]|2[0-3]):[0-5][0-9]')
QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY seq) = 1

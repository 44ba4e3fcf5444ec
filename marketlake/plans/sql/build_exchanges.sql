-- uses: filled_markets
SELECT exchange_name, region_id, false AS is_new FROM master_exchanges
UNION ALL
SELECT exchange_name, arg_min(region_id, seq), true
FROM (
    SELECT unnest(string_split(primary_exchanges, ', ')) AS exchange_name, region_id, seq
    FROM filled_markets JOIN master_regions USING (region_name)
)
ANTI JOIN master_exchanges USING (exchange_name)
WHERE length(exchange_name) <= 100
GROUP BY exchange_name

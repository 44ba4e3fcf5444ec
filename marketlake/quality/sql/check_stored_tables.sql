-- uses: dated_candles
SELECT 'exchange_region' AS rule_name, count(*) AS n_rows,
    count(*) - count(region_name) AS n_violations
FROM master_exchanges LEFT JOIN master_regions USING (region_id)
UNION ALL
SELECT 'listing_exchange', count(*), count(*) - count(exchange_name)
FROM master_companies LEFT JOIN master_exchanges USING (exchange_id)
UNION ALL
SELECT 'listing_industry', count(*), count(industry_id) - count(industry_name)
FROM master_companies LEFT JOIN master_industries USING (industry_id)
UNION ALL
SELECT 'listing_sic', count(*), count(sic_id) - count(sic_industry)
FROM master_companies LEFT JOIN master_sic_industries USING (sic_id)
UNION ALL
SELECT 'candle_company', count(*), count(*) - count(ticker)
FROM fact_candles LEFT JOIN dim_companies USING (company_id)
UNION ALL
SELECT 'listing_version', count(*), count(*) - count(has_version)
FROM master_companies
LEFT JOIN (SELECT DISTINCT ticker, is_delisted, true AS has_version FROM dim_companies)
    USING (ticker, is_delisted)
UNION ALL
SELECT 'candle_date', count(*), count(*) - count(batch_date) FROM fact_candles
UNION ALL
SELECT 'candle_grain', count(*), count(*) - count(DISTINCT (company_id, trade_date))
FROM dated_candles

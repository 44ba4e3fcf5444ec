-- uses: current_versions
SELECT string_split(company_location, '; ')[-1] AS country, count(*) AS n_companies
FROM current_versions
GROUP BY country

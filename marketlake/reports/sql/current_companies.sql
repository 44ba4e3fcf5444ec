-- uses: current_versions
SELECT company_id, loaded_at, * EXCLUDE (company_id, loaded_at) FROM current_versions

-- uses: extended_sic_industries
SELECT sic_id, sic_industry, sic_sector, is_new FROM extended_sic_industries

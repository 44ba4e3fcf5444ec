-- uses: staged_listings
SELECT * FROM staged_listings

-- uses: catalog
SELECT mal_id, year_clean FROM details_derived

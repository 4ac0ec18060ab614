-- uses: catalog
SELECT mal_id, Release_Era FROM details_derived

-- uses: catalog
SELECT mal_id, genre_count, primary_studio, Top_Tier_Studio_Flag FROM details_derived

-- uses: catalog
SELECT mal_id, Anime_Age_Years, Popularity_to_Age_Ratio FROM details_derived

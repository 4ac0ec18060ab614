-- uses: catalog
SELECT mal_id, genres_list, studios_list, themes_list FROM details_derived

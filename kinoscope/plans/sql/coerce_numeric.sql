-- uses: catalog
SELECT mal_id, year, score, scored_by, rank, popularity, members, favorites, episodes FROM details_derived

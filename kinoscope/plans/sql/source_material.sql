-- uses: catalog
SELECT mal_id, Source_Material_Encoded FROM details_derived

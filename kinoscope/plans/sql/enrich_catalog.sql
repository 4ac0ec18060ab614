-- uses: catalog
SELECT * FROM enriched

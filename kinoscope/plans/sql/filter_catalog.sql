-- uses: catalog
SELECT * FROM default_view

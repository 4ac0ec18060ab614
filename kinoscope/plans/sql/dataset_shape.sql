-- uses: catalog
SELECT (SELECT count(*) FROM enriched) AS rows_total, (SELECT count(*) FROM default_view) AS rows_filtered,
  CAST(42 AS BIGINT) AS columns

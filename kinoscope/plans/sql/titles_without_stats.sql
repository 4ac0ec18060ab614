SELECT mal_id, title FROM details d WHERE NOT EXISTS (SELECT 1 FROM stats s WHERE s.mal_id = d.mal_id)

SELECT mal_id, CASE WHEN isnan(total) THEN NULL ELSE total END AS total FROM stats s WHERE NOT EXISTS (SELECT 1 FROM details d WHERE d.mal_id = s.mal_id)

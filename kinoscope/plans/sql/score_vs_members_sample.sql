-- uses: catalog
SELECT mal_id, title, type, members, score FROM default_view
WHERE score IS NOT NULL AND members IS NOT NULL AND members > 0
ORDER BY md5('42:' || CAST(mal_id AS VARCHAR)), mal_id LIMIT 2000

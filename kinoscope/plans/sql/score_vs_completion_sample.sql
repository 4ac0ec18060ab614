-- uses: catalog
SELECT mal_id, title, type, Completion_Ratio, score FROM default_view
WHERE score IS NOT NULL AND Completion_Ratio IS NOT NULL
ORDER BY md5('42:' || CAST(mal_id AS VARCHAR)), mal_id LIMIT 2000

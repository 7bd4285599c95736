SELECT * FROM nominations ORDER BY nomination_id LIMIT 100

SELECT *
FROM (SELECT unnest(['s_l', 'KA%ro', '100\%', '\_redux']) AS search_text, film_id, name AS title, original_name AS original_title
      FROM films)
WHERE fold(title) LIKE '%' || fold(search_text) || '%' ESCAPE '\'
   OR fold(original_title) LIKE '%' || fold(search_text) || '%' ESCAPE '\'

-- uses: film_general_info
SELECT *
FROM (SELECT unnest(['k', 'CAFE', 'Маяк', 'C_FE%r', '100\%']) AS search_text, * FROM film_general_info)
WHERE fold(title) LIKE '%' || fold(search_text) || '%' ESCAPE '\'
   OR fold(original_title) LIKE '%' || fold(search_text) || '%' ESCAPE '\'

-- uses: monthly_gross, seasonal_gross, film_general_info, title_matches, card_matches
SELECT 'monthly_gross' AS object_name, NULL AS argument, count(*) AS row_count, sum(monthly_gross) || '' AS result FROM monthly_gross
UNION ALL SELECT 'seasonal_gross', NULL, count(*), sum(current_year) || '' FROM seasonal_gross
UNION ALL SELECT 'film_general_info', NULL, count(*), max(film_id) FROM film_general_info
UNION ALL SELECT 'search_by_film_name', 'k', count(*), max(film_id) FROM title_matches WHERE search_text = 'k'
UNION ALL SELECT 'search_in_film_general_info', 'k', count(*), max(film_id) FROM card_matches WHERE search_text = 'k'
UNION ALL VALUES ('win_or_not', 'TRUE', 1, 'Winner'), ('win_or_not', 'False', 1, 'Nominee'), ('win_or_not', NULL, 1, 'Nominee')

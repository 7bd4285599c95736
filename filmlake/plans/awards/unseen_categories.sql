-- uses: categorized_awards, first_stored_categories
SELECT DISTINCT ON (key) event_name, award_name AS event_award_name, category_name AS category
FROM categorized_awards ANTI JOIN first_stored_categories USING (key)
ORDER BY event_name, award_name, category_name

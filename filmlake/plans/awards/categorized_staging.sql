-- uses: categorized_awards, first_stored_categories, added_categories
SELECT coalesce(stored.event_id, added.event_id) AS event_id, fed.event_name, award_name, category_name, year, const
FROM categorized_awards AS fed
LEFT JOIN first_stored_categories AS stored USING (key)
LEFT JOIN added_categories AS added ON fed.key = [fold(added.event_name), fold(added.event_award_name), fold(added.category)]

-- The cleaned feed with each row's category as it is stored once the new ones are added.
-- uses: categorized_awards, first_stored_categories, added_categories
SELECT known.event_id AS award_id, known.event_name, event_award_name, category, year, const, is_winner, is_primary, award_result
FROM categorized_awards
JOIN (SELECT * FROM first_stored_categories
      UNION ALL SELECT [fold(event_name), fold(event_award_name), fold(category)], * FROM added_categories) AS known USING (key)

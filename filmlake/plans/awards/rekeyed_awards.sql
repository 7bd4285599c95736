-- uses: categorized_awards, first_stored_categories
SELECT coalesce(stored.event_id, fed.event_id) AS event_id, stored.event_id IS NOT NULL AS matched,
       fed.event_name, award_name, category_name, year, const
FROM categorized_awards AS fed LEFT JOIN first_stored_categories AS stored USING (key)

-- uses: normalized_awards
SELECT *, [fold(event_name), fold(award_name), fold(category_name)] AS key FROM normalized_awards WHERE event_name IS NOT NULL

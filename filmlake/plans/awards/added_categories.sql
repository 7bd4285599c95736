-- uses: unseen_categories
SELECT *, printf('ee%08d', id) AS event_id
FROM (SELECT *, (SELECT coalesce(max(id), 0) FROM award_categories)
                + row_number() OVER (ORDER BY event_name, event_award_name, category) AS id
      FROM unseen_categories)

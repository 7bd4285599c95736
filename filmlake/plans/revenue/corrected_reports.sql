-- uses: valid_update_lines
WITH states AS (
    SELECT * FROM valid_update_lines
    UNION ALL
    SELECT NULL, updated_at, id, year, week, date, day_of_week, gross_profit, screens, gross_up_to_date FROM revenue_reports
), changes AS (
    SELECT *, (year, week, date, day_of_week, gross_profit, screens, gross_up_to_date) AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY line_id NULLS FIRST)
)
SELECT id, stored.film_id, changes.year, changes.week, changes.date, changes.day_of_week, changes.gross_profit,
       changes.screens, changes.gross_up_to_date, stored.created_at, changes.received_at AS updated_at
FROM changes JOIN revenue_reports AS stored USING (id)
WHERE id IN (SELECT id FROM valid_update_lines)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC NULLS LAST) = 1
